"""A tick log kept in few files: the small ones that a poller leaves, and a store that takes them in.

The poller appends a file to the log's folder with each poll. Compaction copies the
ticks of new files into a store with a few large files for each day, and the store
remembers whose ticks it has. Both change in one step, so readers find every tick
exactly once at any time, a run that stops midway can be repeated, and files that
arrive meanwhile stay for the next run. The poller's files are never removed here;
:func:`taken_files` names those that may be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickscope.functions.times import utc_date
from tickscope.schemas import TICK_COLUMNS, TICK_SCHEMA
from tickscope.session import ensure_checkpoint_dir
from tickscope.sources import versions
from tickscope.sources.csv import read_tick_csv
from tickscope.sources.files import files_below

TICKS_PER_FILE = 1_000_000
STORE_SCHEMA = StructType([*TICK_SCHEMA, StructField("fetch_date", DateType())])


def taken_files(store: str) -> list[str]:
    """Files of the log, relative to its folder, whose ticks the store has."""
    return _taken(versions.current(store.rstrip("/")))


def _taken(now: dict | None) -> list[str]:
    return now["taken"] if now else []


def _arrived(spark: SparkSession, log: str, names: list[str], now: dict | None) -> DataFrame:
    """Ticks of those files that a version of the store doesn't have."""
    taken = set(_taken(now))
    places = [f"{log.rstrip('/')}/{n}" for n in names if n not in taken]
    if not places:
        return spark.createDataFrame([], STORE_SCHEMA)
    return read_tick_csv(spark, places).withColumn("fetch_date", utc_date(F.col("fetch_time")))


def read_log(spark: SparkSession, log: str, store: str) -> DataFrame:
    """Every tick of the log, as often as it was logged."""
    now = versions.current(store.rstrip("/"))  # looked up before the files are listed, so none is missed
    stored = versions.read_version(spark, store, now, STORE_SCHEMA)
    return stored.unionByName(_arrived(spark, log, files_below(log), now)).select(*TICK_COLUMNS)


def _files(ticks: DataFrame) -> DataFrame:
    """Each day's files and how many ticks each holds."""
    return ticks.groupBy("fetch_date", F.input_file_name().alias("file")).agg(F.count("*").alias("n"))


def compact(spark: SparkSession, log: str, store: str, ticks_per_file: int = TICKS_PER_FILE) -> DataFrame:
    """Takes the log's new files into the store; only days that gain ticks are rewritten. One run at a time.

    A day of n ticks has at most 1 + n / ``ticks_per_file`` files. Returns, for each
    UTC date of ``fetch_time``, ``files_before`` and ``files_after`` that hold its ticks, and
    their number ``n_rows``. Ticks without a fetch time have a null date.
    """
    ensure_checkpoint_dir(spark)
    store = store.rstrip("/")
    now, names = versions.current(store), files_below(log)
    stored, new = versions.read_version(spark, store, now, STORE_SCHEMA), _arrived(spark, log, names, now)
    before = _files(stored).union(_files(new)).checkpoint()
    sizes = before.groupBy(F.col("fetch_date").alias("day")).agg((1 + F.floor(F.sum("n") / ticks_per_file)).alias("files"))
    days = [r[0] for r in new.select("fetch_date").distinct().collect()]
    if days:
        same_day = F.col("fetch_date").isin([d for d in days if d is not None])
        same_day = same_day | F.col("fetch_date").isNull() if None in days else same_day
        # The sizes have one row for each day, so they are small enough to send everywhere.
        ticks = stored.where(same_day).unionByName(new).join(F.broadcast(sizes), F.col("fetch_date").eqNullSafe(F.col("day")))
        ticks = ticks.repartition("fetch_date", F.pmod(F.xxhash64(*TICK_COLUMNS), "files")).select(*STORE_SCHEMA.names)
        versions.replace(ticks, store, "fetch_date", taken=names)
    after = _files(versions.read(spark, store, STORE_SCHEMA)).withColumn("n_after", F.col("n")).drop("n")
    return (
        before.unionByName(after, allowMissingColumns=True).groupBy("fetch_date")
        .agg(F.count("n").alias("files_before"), F.count("n_after").alias("files_after"), F.sum("n_after").alias("n_rows"))
    )
