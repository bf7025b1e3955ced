"""Dashboard views over a metrics table.

Every view is a lazy DataFrame over the metrics (window_start, ticker,
avg_price, volatility, pct_change, market_status). Per-ticker "newest row"
steps use a grouped ``max`` over a struct led by window_start, which Spark
combines map-side, so a ticker with many windows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.alerts import alert_message_array, price_alert, trend, volatility_alert
from tickscope.functions.text import status_label
from tickscope.functions.times import duration_micros, utc_date
from tickscope.schemas import METRICS_COLUMNS


def filter_ticker(metrics: DataFrame, ticker: str) -> DataFrame:
    """Rows of one ticker, matched exactly (case and white space included)."""
    return metrics.where(F.col("ticker") == F.lit(ticker))


def latest_snapshot(metrics: DataFrame) -> DataFrame:
    """Each ticker's whole row with the greatest window_start, nulls included."""
    rest = [c for c in METRICS_COLUMNS if c != "ticker"]
    newest = F.max(F.struct(*rest)).alias("row")
    return metrics.groupBy("ticker").agg(newest).select(
        *[F.col(f"row.{c}").alias(c) if c != "ticker" else F.col("ticker") for c in METRICS_COLUMNS]
    )


def _ranked(snapshot: DataFrame, order, k: int) -> DataFrame:
    """First k rows in ``order`` with their 1-based position (top-k, then number)."""
    top = snapshot.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_gainers(snapshot: DataFrame, k: int = 3) -> DataFrame:
    """Largest percent changes first, nulls last, ties by ticker; no sign filter."""
    order = [F.col("pct_change").desc_nulls_last(), F.col("ticker").asc()]
    return _ranked(snapshot, order, k).select("ticker", "pct_change", "avg_price", "position")


def top_losers(snapshot: DataFrame, k: int = 3) -> DataFrame:
    """Smallest percent changes first, nulls last, ties by ticker; may overlap gainers."""
    order = [F.col("pct_change").asc_nulls_last(), F.col("ticker").asc()]
    return _ranked(snapshot, order, k).select("ticker", "pct_change", "avg_price", "position")


def rank_by_price(snapshot: DataFrame) -> DataFrame:
    """The snapshot ordered by average price, highest first."""
    return snapshot.orderBy(F.col("avg_price").desc_nulls_last(), F.col("ticker"))


def snapshot_table(snapshot: DataFrame) -> DataFrame:
    """The snapshot with the dashboard's column labels, highest price first."""
    return rank_by_price(snapshot).select(
        F.col("ticker").alias("Ticker"),
        F.col("window_start").alias("Last Update"),
        F.col("avg_price").alias("Avg Price"),
        F.col("volatility").alias("Volatility"),
        F.col("pct_change").alias("% Change"),
    )


def price_alerts(snapshot: DataFrame, threshold: float = 2.0) -> DataFrame:
    return snapshot.select("ticker", "pct_change",
                           price_alert("pct_change", threshold).alias("price_alert"))


def volatility_alerts(snapshot: DataFrame, threshold: float = 5.0) -> DataFrame:
    return snapshot.select("ticker", "volatility",
                           volatility_alert("volatility", threshold).alias("volatility_alert"))


def alert_messages(snapshot: DataFrame, price_threshold: float = 2.0,
                   volatility_threshold: float = 5.0) -> DataFrame:
    """One row per alert text, at most a price and a volatility message per ticker."""
    items = alert_message_array("pct_change", "volatility", price_threshold, volatility_threshold)
    return snapshot.select("ticker", F.explode(items).alias("a")).select(
        "ticker", F.col("a.kind").alias("kind"), F.col("a.message").alias("message"))


def trend_direction(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("ticker", "pct_change", trend("pct_change").alias("trend"))


def alerts_history(metrics: DataFrame, price_threshold: float = 2.0,
                   volatility_threshold: float = 5.0) -> DataFrame:
    """Every metrics row that raises a price or volatility alert."""
    flagged = metrics.select(
        "window_start", "ticker", "pct_change", "volatility",
        price_alert("pct_change", price_threshold).alias("price_alert"),
        volatility_alert("volatility", volatility_threshold).alias("volatility_alert"),
    )
    return flagged.where(F.col("price_alert").isNotNull() | F.col("volatility_alert"))


def index_comovement(metrics: DataFrame, indices) -> DataFrame:
    """How closely each ticker follows each of ``indices``: correlation and beta of their percent changes.

    Only windows count in which both were open and changed by a known amount. Both
    figures are null if the index's changes are all equal, the correlation also if
    the ticker's are.
    """
    known = metrics.where((F.col("market_status") == 1) & F.col("pct_change").isNotNull())
    index = known.where(F.col("ticker").isin(*set(indices))).select("window_start", F.col("ticker").alias("index_ticker"), F.col("pct_change").alias("q"))
    pairs = known.select("window_start", "ticker", F.col("pct_change").alias("p")).join(index, "window_start").where("ticker != index_ticker")
    found = pairs.groupBy("ticker", "index_ticker").agg(
        F.count(F.lit(1)).alias("n_windows"), F.covar_pop("p", "q").alias("both"), F.var_pop("p").alias("own"), F.var_pop("q").alias("index"),
        (F.min("p") < F.max("p")).alias("moves"), (F.min("q") < F.max("q")).alias("index_moves"))
    return found.select("ticker", "index_ticker", "n_windows", F.when(F.col("moves") & F.col("index_moves"), F.try_divide("both", F.sqrt("own") * F.sqrt("index"))).alias("correlation"),
                        F.when(F.col("index_moves"), F.try_divide("both", "index")).alias("beta"))


def alert_incidents(alerts: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Merges alerts of one ticker and kind into incidents as long as their windows of ``size`` overlap.

    An alert for both price and volatility counts for both kinds. ``peak`` is the
    most extreme change, or the greatest volatility. Alerts are combined before the
    shuffle, so a ticker with many of them doesn't reach one task whole.
    """
    kinds = F.array_compact(F.array("price_alert", F.when(F.col("volatility_alert"), F.lit("volatility"))))
    rows = alerts.select("ticker", "window_start", "pct_change", "volatility", F.explode(kinds).alias("kind"))
    # Starts that lie exactly one window apart don't overlap.
    session = F.session_window("window_start", f"{duration_micros(size) - 1} microseconds")
    found = rows.groupBy(session, "ticker", "kind").agg(
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"), F.count(F.lit(1)).alias("n_alerts"),
        F.min("pct_change").alias("least"), F.max("pct_change").alias("most"), F.max("volatility").alias("volatility"))
    peak = F.when(F.col("kind") == "drop", F.col("least")).when(F.col("kind") == "surge", F.col("most")).otherwise(F.col("volatility"))
    return found.select("ticker", "kind", "first_window", "last_window", "n_alerts", peak.alias("peak"))


def movers_per_window(metrics: DataFrame, k: int = 3) -> DataFrame:
    """Top k gainers at every window start (row_number <= k becomes a group limit)."""
    w = Window.partitionBy("window_start").orderBy(F.col("pct_change").desc(), F.col("ticker"))
    return (
        metrics.where(F.col("pct_change").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("window_start", F.col("position").cast("int").alias("position"), "ticker",
                "pct_change")
    )


def list_tickers(metrics: DataFrame) -> DataFrame:
    """Distinct tickers in code-point order with their 1-based position.

    The list has one row per ticker, so numbering it in one partition is bounded
    by the number of tickers, not by the data.
    """
    names = metrics.select("ticker").distinct()
    return names.withColumn(
        "position", F.row_number().over(Window.orderBy("ticker")).cast("int"))


def date_bounds(metrics: DataFrame) -> DataFrame:
    """First and last UTC date of window_start over all tickers (reported, not a filter)."""
    return metrics.agg(
        utc_date(F.min("window_start")).alias("min_date"),
        utc_date(F.max("window_start")).alias("max_date"),
    )


def ticker_history(metrics: DataFrame, ticker: str) -> DataFrame:
    return filter_ticker(metrics, ticker).select(*METRICS_COLUMNS).orderBy("window_start")


def ticker_kpis(metrics: DataFrame, ticker: str) -> DataFrame:
    """Time, average, volatility and change of one ticker's newest window."""
    return (
        filter_ticker(metrics, ticker)
        .orderBy(F.col("window_start").desc())
        .limit(1)
        .select("window_start", "avg_price", "volatility", "pct_change")
    )


def price_volatility_series(metrics: DataFrame, ticker: str) -> DataFrame:
    return (filter_ticker(metrics, ticker)
            .select("window_start", "avg_price", "volatility").orderBy("window_start"))


def change_series(metrics: DataFrame, ticker: str) -> DataFrame:
    return filter_ticker(metrics, ticker).select("window_start", "pct_change").orderBy("window_start")


COMPARED_METRICS = ["avg_price", "volatility", "pct_change"]


def compare_tickers(metrics: DataFrame) -> DataFrame:
    """One long table: a row per metrics row and metric, ordered by ticker and time."""
    long = metrics.unpivot(["ticker", "window_start"], COMPARED_METRICS, "metric", "value")
    order = F.array_position(F.array(*[F.lit(m) for m in COMPARED_METRICS]), F.col("metric"))
    return long.orderBy("ticker", "window_start", order).select(
        "ticker", "window_start", "metric", "value")


def volatility_by_ticker(metrics: DataFrame) -> DataFrame:
    """Mean of non-null volatility and number of windows, per ticker."""
    return metrics.groupBy("ticker").agg(
        F.avg("volatility").alias("mean_volatility"),
        F.count(F.lit(1)).alias("n_windows"),
    )


def change_heatmap(metrics: DataFrame) -> DataFrame:
    """The cells of a heatmap of percent changes: one row per window start and ticker."""
    return metrics.select("window_start", "ticker", "pct_change")


def daily_volatility_summary(metrics: DataFrame) -> DataFrame:
    """Per ticker and UTC date: windows, open windows, mean and peak volatility, mean price."""
    return metrics.groupBy("ticker", utc_date(F.col("window_start")).alias("date")).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count(F.when(F.col("market_status") == 1, True)).alias("n_open"),
        F.avg("volatility").alias("mean_volatility"),
        F.max("volatility").alias("max_volatility"),
        F.avg("avg_price").alias("mean_avg_price"),
    )


def history_table(metrics: DataFrame) -> DataFrame:
    """One ticker's history with the export's labels; status shown as Open/Closed."""
    return metrics.select(
        F.col("window_start").alias("Time"),
        "ticker",
        F.col("avg_price").alias("Average Price"),
        F.col("volatility").alias("Volatility"),
        F.col("pct_change").alias("Percent Change"),
        status_label("market_status").alias("Market Status"),
    )


def newest_first(history: DataFrame) -> DataFrame:
    """The relabelled history table in reverse time order."""
    return history.orderBy(F.col("Time").desc())


def union_metrics(*parts: DataFrame) -> DataFrame:
    """Concatenates metric parts by column name, keeping repeated rows.

    A column missing from a part is null there.
    """
    if not parts:
        raise ValueError("union_metrics needs at least one part")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def recent_window(metrics: DataFrame, span_micros: int, as_of=None) -> DataFrame:
    """Rows with as_of - span <= window_start <= as_of (both ends inclusive).

    Without ``as_of`` the anchor is the newest window_start. It is fetched as
    one scalar first, so the range reaches the scan as literals and a metrics
    table partitioned by date reads only the partitions of the span.
    """
    if as_of is None:
        top = metrics.agg(F.unix_micros(F.max("window_start"))).first()[0]
        if top is None:
            return metrics.where(F.lit(False))
        anchor = F.timestamp_micros(F.lit(top))
        lo = F.timestamp_micros(F.lit(top - span_micros))
    else:
        anchor = F.lit(as_of).cast("timestamp")
        lo = F.timestamp_micros(F.unix_micros(anchor) - F.lit(span_micros))
    cond = (F.col("window_start") >= lo) & (F.col("window_start") <= anchor)
    if "date" in metrics.columns:
        cond = cond & (F.col("date") >= utc_date(lo)) & (F.col("date") <= utc_date(anchor))
    return metrics.where(cond)
