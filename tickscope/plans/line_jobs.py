"""Jobs on the receiving side of the metric lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.text import EXTRACT_TIME_FORMAT
from tickscope.functions.times import duration_micros
from tickscope.operators import lines as L
from tickscope.operators.metrics import window_metrics
from tickscope.operators.views import recent_window, union_metrics
from tickscope.plans.metrics_jobs import ticks_of
from tickscope.schemas import METRICS_COLUMNS
from tickscope.session import fresh_dir, use_utc
from tickscope.sources.csv import KEEP_SPACES, read_metrics_extract, write_metrics_extract
from tickscope.sources.tables import read_table


def lines_of(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "metric_lines")


def decode_metric_lines_job(spark: SparkSession, base: str, quarantine: str | None = None):
    """Typed rows from the received lines; malformed lines go to a quarantine table."""
    lines = lines_of(spark, base)
    path = quarantine or fresh_dir(spark, "line-quarantine")
    L.malformed_metric_lines(lines).write.mode("overwrite").parquet(path)
    return L.decode_metric_lines(lines)


def latest_metric_revisions_job(spark, base):
    """The newest received version of each window."""
    return L.latest_metric_revisions(lines_of(spark, base))


def recompute_pct_change_from_lines_job(spark, base):
    """Percent change recomputed from the received averages."""
    return L.recompute_pct_change(L.latest_metric_revisions(lines_of(spark, base)))


def dashboard_playback_job(spark, base, every: str = "10 minutes", out: str | None = None):
    """What the dashboard showed at each refresh, from the lines received by then; every refresh is saved as a CSV extract."""
    shown = L.shown_at_refreshes(L.decode_metric_lines(lines_of(spark, base)), every)
    path = out or fresh_dir(spark, "playback")
    (shown.withColumn("refresh", F.date_format("refresh_time", "yyyyMMdd-HHmmss")).repartition("refresh")
     .write.partitionBy("refresh").option("header", True).option("timestampFormat", EXTRACT_TIME_FORMAT)
     .options(**KEEP_SPACES).csv(path))
    return (spark.read.schema(shown.schema).option("header", True).option("timestampFormat", EXTRACT_TIME_FORMAT)
            .options(**KEEP_SPACES).csv(path).select(*shown.columns))


def recent_lines_extract_job(spark, base, span: str = "10 minutes", as_of=None):
    """The receiving side's ten-minute extract, written as CSV and read back."""
    revisions = L.latest_metric_revisions(lines_of(spark, base)).select(*METRICS_COLUMNS)
    stored = fresh_dir(spark, "revisions")
    revisions.write.mode("overwrite").parquet(stored)
    recent = recent_window(spark.read.parquet(stored), duration_micros(span), as_of)
    path = fresh_dir(spark, "recent-lines-extract")
    write_metrics_extract(recent, path)
    return read_metrics_extract(spark, path)


def load_metric_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV part of an extract folder as one typed table, as the dashboard loads it."""
    use_utc(spark)
    return read_metrics_extract(spark, path)


def combined_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Computed and received windows in one table; columns that one side lacks are null there."""
    both = union_metrics(window_metrics(ticks_of(spark, base)), L.latest_metric_revisions(lines_of(spark, base)))
    return both.select("window_start", "window_end", "ticker", "avg_price", "volatility", "pct_change",
                       "market_status", "received_at")
