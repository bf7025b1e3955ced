"""CSV at the edges: the tick log folder, metrics extracts and ticker exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.functions.text import EXTRACT_TIME_FORMAT
from tickscope.schemas import METRICS_SCHEMA, TICK_COLUMNS, TICK_SCHEMA
from tickscope.sources import versions
from tickscope.sources.files import names_in

# Times are written with microseconds; the reader accepts them with or without a fraction.
TICK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
# Tickers are compared exactly; Spark would otherwise trim them on write.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_tick_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every tick CSV below ``path`` (nested folders too), or those listed, under the fixed tick schema."""
    return (
        spark.read.schema(TICK_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("timestampFormat", TICK_TIME_FORMAT)
        .options(**KEEP_SPACES)
        .csv(path)
    )


def append_ticks(ticks: DataFrame, path: str) -> None:
    """Appends one poll's ticks to the tick log as new files; earlier files are never rewritten.

    Each append adds new part files with a header, so a file stream over the
    folder sees every poll. Times carry their offset.
    """
    (ticks.select(*TICK_COLUMNS).write.mode("append")
     .option("header", True).option("timestampFormat", TICK_TIME_FORMAT)
     .options(**KEEP_SPACES).csv(path))


def write_metrics_extract(metrics: DataFrame, path: str) -> None:
    """Replaces the extract at ``path``: CSV with a header, offset timestamps, nulls empty.

    Readers see the old extract until the new one is complete.
    """
    writer = (metrics.write
              .option("header", True)
              .option("timestampFormat", EXTRACT_TIME_FORMAT)
              .option("nullValue", "")
              .option("emptyValue", "")
              .options(**KEEP_SPACES))
    path = path.rstrip("/")
    folder = versions.write_folder(path, writer.csv)
    versions.switch(path, versions.current(path), {"parts": {"": folder}})


def read_metrics_extract(spark: SparkSession, path: str) -> DataFrame:
    """All ``part-*.csv`` files of an extract or a plain folder, concatenated, repeats kept.

    Other files in the folder are ignored, a header-only part adds no rows and
    a folder without parts gives an empty table. Times convert to instants.
    """
    now = versions.current(path.rstrip("/"))
    if now is None and not names_in(path):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return (
        spark.read.schema(METRICS_SCHEMA)
        .option("header", True)
        .option("pathGlobFilter", "part-*.csv")
        .option("timestampFormat", EXTRACT_TIME_FORMAT)
        .option("mode", "PERMISSIVE")
        .options(**KEEP_SPACES)
        .csv(f"{path.rstrip('/')}/rows/{now['parts']['']}" if now else path)
    )


def export_ticker_csv(history: DataFrame, path: str) -> None:
    """One ticker's relabelled history as UTF-8 CSV, oldest first, in a single file."""
    (history.repartition(1).sortWithinPartitions("Time").write.mode("overwrite")
     .option("header", True).option("timestampFormat", EXTRACT_TIME_FORMAT)
     .option("encoding", "UTF-8").options(**KEEP_SPACES).csv(path))


def read_ticker_export(spark: SparkSession, path: str) -> DataFrame:
    """A ticker export with its types."""
    schema = ("Time timestamp, ticker string, `Average Price` double, Volatility double, "
              "`Percent Change` double, `Market Status` string")
    return (spark.read.schema(schema).option("header", True).option("timestampFormat", EXTRACT_TIME_FORMAT)
            .options(**KEEP_SPACES).csv(path))
