"""Jobs that compute, store and maintain the window metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.text import encode_line
from tickscope.functions.times import duration_micros, utc_date
from tickscope.operators.metrics import (
    DEFAULT_SIZE, DEFAULT_SLIDE, finish_partials, merge_partials, metrics_table,
    tumbling_metrics, window_metrics, window_partials, with_pct_change,
)
from tickscope.operators.ticks import corrected_ticks
from tickscope.operators.views import recent_window
from tickscope.schemas import METRICS_COLUMNS
from tickscope.session import ensure_checkpoint_dir, fresh_dir, use_utc
from tickscope.sources import versions
from tickscope.sources.csv import read_metrics_extract, write_metrics_extract
from tickscope.sources.tables import read_table

STORED = ["n_ticks", "n", "total", "m2", "status", "start"]


def ticks_of(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "tick_log")


def window_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute windows sliding every minute: average, volatility, status per ticker."""
    return window_metrics(ticks_of(spark, base))


def write_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Stores a metrics table partitioned by the UTC date of window_start and reads it back."""
    versions.replace(metrics.withColumn("date", utc_date(F.col("window_start"))), path, "date", emptied=lambda _: True)
    return versions.read(metrics.sparkSession, path)


def metrics_with_change_job(spark: SparkSession, base: str, size: str = DEFAULT_SIZE,
                            slide: str = DEFAULT_SLIDE) -> DataFrame:
    """The metrics table (with percent change), written once for the views and extracts."""
    m = metrics_table(ticks_of(spark, base), size, slide)
    stored = write_metrics(m, fresh_dir(spark, "metrics"))
    return stored.select(*METRICS_COLUMNS)


def hourly_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Five-hour windows sliding every hour, with percent change, for sparse tickers."""
    return metrics_table(ticks_of(spark, base), "5 hours", "1 hour")


def tumbling_minute_metrics_job(spark: SparkSession, base: str, size: str = "1 minute") -> DataFrame:
    """Non-overlapping windows (size equals slide) with the number of ticks in each."""
    return tumbling_metrics(ticks_of(spark, base), size)


def encode_metric_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Each metrics row as the six-field text line sent downstream."""
    m = metrics_table(ticks_of(spark, base))
    return m.select("window_start", "ticker", encode_line().alias("line"))


def recent_metrics_extract_job(spark: SparkSession, base: str, span: str = "10 minutes",
                               as_of=None) -> DataFrame:
    """Writes the trailing span of the metrics table as the dashboard's CSV extract.

    Percent change is computed before the cut, so the oldest kept rows still
    compare with earlier windows. The metrics are stored first, so the anchor
    (newest window_start) is read from the table rather than recomputed.
    """
    path = fresh_dir(spark, "metrics")
    stored = write_metrics(metrics_table(ticks_of(spark, base)), path)
    recent = recent_window(stored, duration_micros(span), as_of).select(*METRICS_COLUMNS)
    path = fresh_dir(spark, "recent-extract")
    write_metrics_extract(recent.select(*METRICS_COLUMNS), path)
    return read_metrics_extract(spark, path)


# ----------------------------------------------------------------- maintenance


def _stored_partials(ticks: DataFrame, size: str, slide: str) -> DataFrame:
    """Window metrics plus the partial aggregates that let later ticks merge in."""
    return finish_partials(window_partials(ticks, size, slide), size, keep_partials=True)


def backfill_range(spark: SparkSession, ticks: DataFrame, path: str, start, end,
                   size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Recomputes windows with start in [start, end) and replaces just that slice.

    Only ticks in [start, end + size) are read (the filter reaches the scan).
    Each ticker's percent change for its first window in range compares with
    its newest stored window before ``start``. Rows outside the range are
    left untouched; running twice gives the same table.
    """
    size_us = duration_micros(size)
    a, b = as_ts(start), as_ts(end)
    b_ext = F.timestamp_micros(F.unix_micros(b) + F.lit(size_us))
    scope = ticks.where((F.col("datetime") >= a) & (F.col("datetime") < b_ext))
    fresh = window_metrics(scope, size, slide).where(
        (F.col("window_start") >= a) & (F.col("window_start") < b))

    table = versions.read(spark, path)
    before = (table.where((F.col("date") <= utc_date(a)) & (F.col("window_start") < a))
              .groupBy("ticker").agg(F.max(F.struct("window_start", "avg_price")).alias("p"))
              .select(F.col("p.window_start").alias("window_start"), "ticker",
                      F.col("p.avg_price").alias("avg_price"), F.lit(True).alias("_prior")))
    chained = with_pct_change(
        fresh.select("window_start", "ticker", "avg_price", "volatility", "market_status",
                     F.lit(False).alias("_prior"))
        .unionByName(before, allowMissingColumns=True))
    new_rows = chained.where(~F.col("_prior")).select(*METRICS_COLUMNS)

    lo, hi = spark.range(1).select(utc_date(a), utc_date(F.timestamp_micros(F.unix_micros(b) - F.lit(1)))).first()
    touched = table.where((F.col("date") >= lo) & (F.col("date") <= hi))
    kept = touched.where(~((F.col("window_start") >= a) & (F.col("window_start") < b)))
    rows = kept.select(*METRICS_COLUMNS).unionByName(new_rows).withColumn(
        "date", utc_date(F.col("window_start")))
    versions.replace(rows, path, "date", emptied=lambda day: str(lo) <= day <= str(hi))
    return versions.read(spark, path)


HOUR_US = 3_600_000_000


def as_ts(value) -> F.Column:
    """A timestamp column from a column, microseconds since the epoch, or UTC text."""
    if isinstance(value, F.Column):
        return value
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    return F.lit(value).cast("timestamp")


def default_backfill_range(ticks: DataFrame):
    """From one hour after the first poll's hour, for three hours (as epoch micros).

    The bounds are plain literals, so the range filter reaches the Parquet scan.
    """
    first = ticks.agg(F.unix_micros(F.min("fetch_time"))).first()[0]
    start = first - first % HOUR_US + HOUR_US
    return start, start + 3 * HOUR_US


def backfill_window_metrics_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Builds the metrics table, then backfills one range of it; returns that range. Without ticks there is none."""
    ticks = ticks_of(spark, base)
    if ticks.isEmpty():
        return metrics_table(ticks)
    if start is None or end is None:
        start, end = default_backfill_range(ticks)
    path = fresh_dir(spark, "metrics")
    write_metrics(metrics_table(ticks), path)
    table = backfill_range(spark, ticks, path, start, end)
    a, b = as_ts(start), as_ts(end)
    return table.where((F.col("window_start") >= a) & (F.col("window_start") < b)).select(
        *METRICS_COLUMNS)


def merge_late_ticks(spark: SparkSession, path: str, arriving: DataFrame,
                     size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Upserts windows touched by ``arriving`` ticks into the stored partials table.

    Arriving ticks are reduced to window partials and merged with the stored
    partials of the same windows; earlier ticks are never reread. Returns the
    touched windows with action 'update' (window existed) or 'insert'.
    """
    table = versions.read(spark, path)
    incoming = window_partials(arriving, size, slide)
    inc = incoming.select("ticker", "start", F.struct("n_ticks", "n", "total", "m2", "status")
                          .alias("b"))
    dates = incoming.select(utc_date(F.timestamp_micros("start")).alias("date")).distinct()
    old = table.join(dates, "date", "left_semi")
    cur = old.select("ticker", "start", F.struct("n_ticks", "n", "total", "m2", "status")
                     .alias("a"))
    ensure_checkpoint_dir(spark)
    merged = inc.join(cur, ["ticker", "start"], "left").select(
        "ticker", "start", *merge_partials("a", "b"),
        F.when(F.col("a").isNotNull(), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
    ).checkpoint(eager=True)
    changed = finish_partials(merged.drop("action"), size, keep_partials=True)
    untouched = old.join(incoming.select("ticker", "start"), ["ticker", "start"], "left_anti")
    rows = untouched.select(*changed.columns).unionByName(changed).withColumn(
        "date", utc_date(F.col("window_start")))
    report = finish_partials(merged, size, carry=["action"])
    versions.replace(rows, path, "date")
    return report.select("window_start", "ticker", "avg_price", "volatility", "market_status",
                         "action")


def merge_window_revisions_job(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Stores window metrics of ticks polled before ``cutoff``, then merges the later ones."""
    ticks = ticks_of(spark, base)
    if cutoff is None:
        lo, hi = ticks.agg(F.unix_micros(F.min("fetch_time")),
                           F.unix_micros(F.max("fetch_time"))).first()
        cutoff = (lo + hi) // 2 if lo is not None else 0
    c = as_ts(cutoff)
    path = fresh_dir(spark, "window-partials")
    first = _stored_partials(ticks.where(F.col("fetch_time") < c), DEFAULT_SIZE, DEFAULT_SLIDE)
    versions.replace(first.withColumn("date", utc_date(F.col("window_start"))), path, "date")
    return merge_late_ticks(spark, path, ticks.where(F.col("fetch_time") >= c))


def restate_metrics_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How the metrics change when ticks logged from unfinished or revised bars take the bars' final closes.

    The corrected log is written as a table of its own; the original stays. One row
    for each window that holds a corrected tick.
    """
    log = ticks_of(spark, base)
    path = out or fresh_dir(spark, "corrected-ticks")
    corrected_ticks(log, read_table(spark, base, "minute_bars")).write.parquet(path)
    corrected = spark.read.parquet(path)
    touched = window_metrics(corrected.where("corrected"), with_counts=True)
    result = touched.select("window_start", "ticker", F.col("n_ticks").alias("n_corrected"))
    for name, ticks in (("old", log), ("new", corrected)):
        values = [F.col(c).alias(f"{name}_{c}") for c in METRICS_COLUMNS[2:5]]
        result = result.join(metrics_table(ticks).select("window_start", "ticker", *values), ["window_start", "ticker"])
    return result.select("window_start", "ticker", "n_corrected", *[f"{name}_{c}" for c in METRICS_COLUMNS[2:5] for name in ("old", "new")])
