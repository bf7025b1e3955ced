"""Alarms for tickers whose polls stop arriving, kept current by a tick stream.

The table holds, for each ticker and UTC day, the stretches in which polls followed
each other closely enough, and before which of them the ticker had been silent. New
polls extend, join or add stretches. Polls are a set, so repeated ticks, a repeated
micro-batch, late arrival and grouping don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from tickscope.functions.times import duration_micros, utc_date
from tickscope.sources import versions

STRETCHES = StructType([
    StructField("ticker", StringType()), StructField("polled_from", TimestampType()), StructField("polled_until", TimestampType()),
    StructField("silent_since", TimestampType()), StructField("date", DateType()),
])


def _apart(earlier, later, limit: int):
    """Whether two times lie more than ``limit`` microseconds apart; null if one is missing."""
    return F.unix_micros(later) - F.unix_micros(earlier) > limit


def add_polls(spark: SparkSession, path: str, ticks: DataFrame, limit: str = "10 minutes") -> None:
    """Folds the polls of some ticks into the table at ``path``. Days from the first new poll on are rewritten."""
    now = versions.current(path)
    if now and now["limit"] != limit:
        raise ValueError(f"{path} is kept with a limit of {now['limit']}, not {limit}")
    polls = ticks.where("fetch_time is not null").select("ticker", "fetch_time").distinct().persist()
    try:
        first = polls.agg(utc_date(F.min("fetch_time"))).first()[0]
        if first is None:
            return
        micros = duration_micros(limit)
        table = versions.read(spark, path, STRETCHES)
        known = table.where(F.col("date") >= F.lit(first)).select("ticker", "polled_from", "polled_until")
        rows = known.union(polls.select("ticker", "fetch_time", "fetch_time")).withColumn("date", utc_date(F.col("polled_from")))
        day = Window.partitionBy("ticker", "date").orderBy("polled_from", "polled_until")
        reached = F.max("polled_until").over(day.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("begins", F.coalesce(_apart(reached, F.col("polled_from"), micros), F.lit(True)).cast("int"))
        rows = rows.withColumn("number", F.sum("begins").over(day.rowsBetween(Window.unboundedPreceding, 0)))
        stretches = rows.groupBy("ticker", "date", "number").agg(F.min("polled_from").alias("polled_from"), F.max("polled_until").alias("polled_until"))
        before = table.where(F.col("date") < F.lit(first)).groupBy("ticker").agg(F.max("polled_until").alias("polled_until"))
        stretches = stretches.unionByName(before, allowMissingColumns=True)
        last = F.lag("polled_until").over(Window.partitionBy("ticker").orderBy("polled_until"))
        stretches = stretches.withColumn("last", last).where("date is not null")
        silent = F.when(_apart(F.col("last"), F.col("polled_from"), micros), F.col("last"))
        versions.replace(stretches.withColumn("silent_since", silent).select(*STRETCHES.names), path, "date", limit=limit)
    finally:
        polls.unpersist()


def silence_alarms(spark: SparkSession, path: str) -> DataFrame:
    """One row per silence: ticker, silent_since (its last poll) and resumed_at, null while it lasts.

    A ticker is silent if its last poll lies more than the limit before the newest poll of all.
    """
    now = versions.current(path)
    table = versions.read(spark, path, STRETCHES)
    over = table.where("silent_since is not null").select("ticker", "silent_since", F.col("polled_from").alias("resumed_at"))
    newest = table.agg(F.max("polled_until")).first()[0]
    if newest is None:
        return over
    last = table.groupBy("ticker").agg(F.max("polled_until").alias("silent_since"))
    lasting = last.where(_apart(F.col("silent_since"), F.lit(newest), duration_micros(now["limit"])))
    return over.unionByName(lasting.withColumn("resumed_at", F.lit(None).cast("timestamp")))


def start_silence_alarms(ticks: DataFrame, path: str, checkpoint: str, limit: str = "10 minutes",
                         every: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Keeps the alarms of a tick stream; read them with :func:`silence_alarms` at any time."""
    writer = ticks.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: add_polls(batch.sparkSession, path, batch, limit))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()
