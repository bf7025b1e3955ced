"""Dashboard views over the metrics of the tick log.

Each job derives the metrics (five-minute windows sliding every minute, with
percent change) from the tick log and applies one view. If the session's setting
``tickscope.metrics.table`` names a folder, the metrics are kept there: the first
view adds the ticks that the table doesn't cover yet, and further ones just read
it. ``dashboard_refresh`` stores the metrics once and derives every view from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.times import duration_micros
from tickscope.operators import views as V
from tickscope.operators.metrics import DEFAULT_SIZE, DEFAULT_SLIDE, metrics_table
from tickscope.operators.ticks import WIDE_FEED_TICKERS
from tickscope.plans.metrics_jobs import ticks_of, write_metrics
from tickscope.plans.stored_metrics import bring_up_to_date
from tickscope.schemas import METRICS_COLUMNS
from tickscope.session import fresh_dir
from tickscope.sources.csv import export_ticker_csv, read_metrics_extract, read_ticker_export, write_metrics_extract

DEFAULT_TICKER = "^QXM"
KEPT_TABLE = "tickscope.metrics.table"


def metrics_of(spark: SparkSession, base: str) -> DataFrame:
    kept = spark.conf.get(KEPT_TABLE, None)
    if kept:
        return bring_up_to_date(spark, kept, ticks_of(spark, base)).select(*METRICS_COLUMNS)
    return metrics_table(ticks_of(spark, base))


def snapshot_of(spark: SparkSession, base: str) -> DataFrame:
    return V.latest_snapshot(metrics_of(spark, base))


def list_tickers_job(spark, base):
    """Distinct tickers, sorted, for the ticker picker.

    Every ticker with a timed tick has metrics, so none are computed here.
    """
    return V.list_tickers(ticks_of(spark, base).where("datetime is not null"))


def date_bounds_job(spark, base):
    """First and last UTC date covered by the metrics: those of the first and last tick's windows."""
    ends = ticks_of(spark, base).agg(F.array(F.min("datetime"), F.max("datetime")).alias("ends"))
    ends = ends.select(F.explode("ends").alias("datetime"))
    windows = ends.select(F.window("datetime", DEFAULT_SIZE, DEFAULT_SLIDE).alias("w"))
    return V.date_bounds(windows.select(F.col("w.start").alias("window_start")))


def ticker_history_job(spark, base, ticker: str = DEFAULT_TICKER):
    """One ticker's full metrics history, oldest first."""
    return V.ticker_history(metrics_of(spark, base), ticker)


def ticker_kpis_job(spark, base, ticker: str = DEFAULT_TICKER):
    """One ticker's newest window: time, average, volatility, change."""
    return V.ticker_kpis(metrics_of(spark, base), ticker)


def latest_snapshot_job(spark, base):
    """Each ticker's newest metrics row."""
    return snapshot_of(spark, base)


def snapshot_table_job(spark, base):
    """Each ticker's newest row under the dashboard's labels, highest average price first."""
    return V.snapshot_table(snapshot_of(spark, base))


def change_heatmap_job(spark, base):
    """Percent change of every window and ticker, for a heatmap."""
    return V.change_heatmap(metrics_of(spark, base))


def newest_history_job(spark, base, ticker: str = DEFAULT_TICKER):
    """One ticker's history under the dashboard's labels, newest first."""
    return V.newest_first(V.history_table(V.filter_ticker(metrics_of(spark, base), ticker)))


def ticker_export_job(spark, base, ticker: str = DEFAULT_TICKER):
    """Exports one ticker's history as CSV, oldest first, and reads it back."""
    path = fresh_dir(spark, "export")
    export_ticker_csv(V.history_table(V.filter_ticker(metrics_of(spark, base), ticker)), path)
    return read_ticker_export(spark, path)


def top_gainers_job(spark, base, k: int = 3):
    return V.top_gainers(snapshot_of(spark, base), k)


def top_losers_job(spark, base, k: int = 3):
    return V.top_losers(snapshot_of(spark, base), k)


def price_alerts_job(spark, base, threshold: float = 2.0):
    return V.price_alerts(snapshot_of(spark, base), threshold)


def volatility_alerts_job(spark, base, threshold: float = 5.0):
    return V.volatility_alerts(snapshot_of(spark, base), threshold)


def alert_messages_job(spark, base):
    return V.alert_messages(snapshot_of(spark, base))


def trend_direction_job(spark, base):
    return V.trend_direction(snapshot_of(spark, base))


def price_volatility_series_job(spark, base, ticker: str = DEFAULT_TICKER):
    return V.price_volatility_series(metrics_of(spark, base), ticker)


def change_series_job(spark, base, ticker: str = DEFAULT_TICKER):
    return V.change_series(metrics_of(spark, base), ticker)


def compare_tickers_job(spark, base):
    return V.compare_tickers(metrics_of(spark, base))


def volatility_by_ticker_job(spark, base):
    return V.volatility_by_ticker(metrics_of(spark, base))


def alerts_history_job(spark, base):
    return V.alerts_history(metrics_of(spark, base))


def index_comovement_job(spark, base, indices=tuple(WIDE_FEED_TICKERS.values())):
    """How closely each ticker follows each major index."""
    return V.index_comovement(metrics_of(spark, base), indices)


def alert_incidents_job(spark, base):
    """Each move that raised alerts, once, however many overlapping windows it touched."""
    return V.alert_incidents(alerts_history_job(spark, base))


def movers_per_window_job(spark, base, k: int = 3):
    return V.movers_per_window(metrics_of(spark, base), k)


def daily_volatility_summary_job(spark, base):
    return V.daily_volatility_summary(metrics_of(spark, base))


def dashboard_refresh(spark: SparkSession, base: str, ticker: str = DEFAULT_TICKER,
                      out: str | None = None, k: int = 3) -> dict[str, DataFrame]:
    """Refreshes every dashboard output from one stored metrics table.

    Writes the metrics once, then each view as a Parquet table below ``out``
    (and the ticker export as CSV). Returns the written outputs by name.
    """
    out = out or fresh_dir(spark, "dashboard")
    m = write_metrics(metrics_of(spark, base), f"{out}/metrics").select(*METRICS_COLUMNS)
    snap = V.latest_snapshot(m)
    tickers = V.list_tickers(m)
    views = {
        "tickers": tickers,
        "date_bounds": V.date_bounds(m),
        "snapshot": V.snapshot_table(snap),
        "top_gainers": V.top_gainers(snap, k),
        "top_losers": V.top_losers(snap, k),
        "price_alerts": V.price_alerts(snap),
        "volatility_alerts": V.volatility_alerts(snap),
        "alert_messages": V.alert_messages(snap),
        "trend": V.trend_direction(snap),
        "kpis": V.ticker_kpis(m, ticker),
        "price_volatility_series": V.price_volatility_series(m, ticker),
        "change_series": V.change_series(m, ticker),
        "compare": V.compare_tickers(m),
        "volatility_bars": V.volatility_by_ticker(m),
        "heatmap": V.change_heatmap(m),
        "recent": V.recent_window(m, duration_micros("10 minutes")),
    }
    result = {}
    for name, df in views.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        result[name] = spark.read.parquet(path)
    export_ticker_csv(V.history_table(V.filter_ticker(m, ticker)), f"{out}/export")
    result["export"] = read_ticker_export(spark, f"{out}/export")
    write_metrics_extract(result["recent"], f"{out}/recent_extract")
    result["recent_extract"] = read_metrics_extract(spark, f"{out}/recent_extract")
    return result


def dashboard_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the whole refresh and returns its inventory: one row per written output."""
    outputs = dashboard_refresh(spark, base)
    rows = [(name, df.count()) for name, df in outputs.items()]
    return spark.createDataFrame(rows, "output string, n_rows long").withColumn(
        "ok", F.col("n_rows") >= 0)
