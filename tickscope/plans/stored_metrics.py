"""One stored metrics table that knows which ticks it covers.

Each run folds only the ticks that are new to it into the table. Beside the
metrics, a row keeps the sums that later ticks of its window are added to. The
table's new rows and how far they cover the ticks become current in one step, so a
run that stops midway changes nothing, and repeating it counts no tick twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from tickscope.functions.times import duration_micros, utc_date
from tickscope.operators.metrics import DEFAULT_SIZE, DEFAULT_SLIDE, finish_partials, merge_partials, window_partials, with_pct_change
from tickscope.plans.metrics_jobs import ticks_of
from tickscope.schemas import METRICS_COLUMNS, METRICS_SCHEMA
from tickscope.session import fresh_dir
from tickscope.sources import versions

SUMS = ["n_ticks", "n", "total", "m2", "status"]
TABLE_SCHEMA = StructType([
    *METRICS_SCHEMA, StructField("start", LongType()), StructField("n_ticks", LongType()), StructField("n", LongType()),
    StructField("total", DecimalType(37, 10)), StructField("m2", DoubleType()), StructField("status", IntegerType()),
    StructField("first_run", LongType()), StructField("last_run", LongType()), StructField("date", DateType()),
])


def add_ticks(spark: SparkSession, path: str, ticks: DataFrame, upto: int, run: int | None = None,
              size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> int | None:
    """Folds the ticks of one run into the metrics table at ``path``.

    ``upto`` says how far they go and rises from run to run; ticks that the table
    covers already are left out. ``run`` names the run in its rows (``upto`` if not given). The days from the first
    window that changes are rewritten, since a revised average also changes the
    percent change of the ticker's next window; ticks of earlier runs aren't read.
    Returns the time of the earliest tick in microseconds, None without any.
    """
    now = versions.current(path)
    earliest = ticks.agg(F.unix_micros(F.min("datetime"))).first()[0]
    if now and upto <= now["covered"]:
        return earliest
    if earliest is None:
        if now:
            versions.switch(path, now, {**now, "covered": upto})
        return None
    first_day = utc_date(F.timestamp_micros(F.lit(earliest - duration_micros(size) + 1)))
    table = versions.read(spark, path, TABLE_SCHEMA)
    new = window_partials(ticks, size, slide, few=True).select("ticker", "start", F.struct(*SUMS).alias("b"))
    old = table.where(F.col("date") >= first_day).select("ticker", "start", F.struct(*SUMS).alias("a"), "first_run", "last_run")
    run_number = F.lit(upto if run is None else run).cast("long")
    merged = old.join(new, ["ticker", "start"], "full").select(
        "ticker", "start", *merge_partials("a", "b"), F.coalesce("first_run", run_number).alias("first_run"),
        F.when(F.col("b").isNotNull(), run_number).otherwise(F.col("last_run")).alias("last_run"))
    fresh = finish_partials(merged, size, keep_partials=True, carry=["first_run", "last_run"]).drop("window_end")
    before = (table.where(F.col("date") < first_day).groupBy("ticker")
              .agg(F.max(F.struct("window_start", "avg_price")).alias("p")).select("ticker", "p.*"))
    rows = with_pct_change(fresh.unionByName(before, allowMissingColumns=True)).where("n_ticks is not null")
    rows = rows.withColumn("date", utc_date(F.col("window_start")))
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMA])
    versions.replace(rows, path, "date", covered=upto)
    return earliest


def stored_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics of all ticks so far."""
    return versions.read(spark, path, TABLE_SCHEMA).select(*METRICS_COLUMNS)


def bring_up_to_date(spark: SparkSession, path: str, ticks: DataFrame, every: str = "4 hours") -> DataFrame:
    """Takes the ticks polled after those that the table covers, a slice of fetch times after the other; returns the table.

    A run is named by the start of its slice. All ticks of one fetch time must be
    logged by then: more of the newest one would not be seen later.
    """
    step = duration_micros(every)
    now = versions.current(path)
    fetched = F.unix_micros("fetch_time")
    ahead = ticks if now is None else ticks.where(F.col("fetch_time") > F.timestamp_micros(F.lit(now["covered"])))
    ahead = ahead.where("fetch_time is not null").withColumn("run", fetched - F.pmod(fetched, F.lit(step)))
    slices = ahead.groupBy("run").agg(F.max(fetched).alias("upto")).orderBy("run").collect()  # one row for each slice
    if slices:  # later ticks may be logged meanwhile
        ahead = ahead.where(fetched <= slices[-1].upto)
    if len(slices) > 1:  # dealt out once, so that no run reads the ticks of the others
        dealt = fresh_dir(spark, "tick-slices")
        ahead.hint("rebalance", "run").write.partitionBy("run").parquet(dealt)
    for run, upto in slices:
        own = spark.read.schema(ticks.schema).parquet(f"{dealt}/run={run}") if len(slices) > 1 else ahead.drop("run")
        add_ticks(spark, path, own, upto, run)
    return versions.read(spark, path, TABLE_SCHEMA)


def incremental_metrics_job(spark: SparkSession, base: str, every: str = "4 hours", table: str | None = None) -> DataFrame:
    """Brings a stored metrics table up to date with the tick log; shows which runs first and last added to each window."""
    rows = bring_up_to_date(spark, table or fresh_dir(spark, "kept-metrics"), ticks_of(spark, base), every)
    return rows.select(*METRICS_COLUMNS, F.timestamp_micros("first_run").alias("first_run"), F.timestamp_micros("last_run").alias("last_run"))
