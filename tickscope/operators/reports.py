"""Data-quality and coverage reports over the tick log and the bar feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.prices import is_price, nan_to_null
from tickscope.functions.times import utc_date
from tickscope.schemas import TICK_COLUMNS

def _open():
    return F.col("market_status") == 1


def _closed():
    return F.col("market_status") == 0


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, True))


def repeated_poll_report(ticks: DataFrame) -> DataFrame:
    """Per ticker: rows, distinct rows, open rows, distinct open bar times, closed rows.

    Identical rows are first folded into one row with a multiplicity (Spark
    groups nulls together and NaN with NaN), which is combined map-side; the
    per-ticker step then works on distinct rows only.
    """
    rows = ticks.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return rows.groupBy("ticker").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.coalesce(F.sum(F.when(_open(), F.col("copies"))), F.lit(0)).cast("long").alias("n_open_rows"),
        F.count_distinct(F.when(_open(), F.col("datetime"))).alias("n_open_bars"),
        F.coalesce(F.sum(F.when(_closed(), F.col("copies"))), F.lit(0)).cast("long")
        .alias("n_closed_rows"),
    )


def late_tick_report(ticks: DataFrame, delay_micros: int = 600_000_000) -> DataFrame:
    """Per ticker and UTC fetch date: ticks whose event time lags the poll by more than ``delay``."""
    lag = F.unix_micros("fetch_time") - F.unix_micros("datetime")
    late = lag > F.lit(delay_micros)
    return ticks.groupBy("ticker", utc_date(F.col("fetch_time")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        _count_if(F.col("datetime").isNull()).alias("n_null_time"),
        _count_if(late).alias("n_late"),
        _count_if(late & _open()).alias("n_late_open"),
        F.floor(F.max(lag) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def fallback_tick_share(ticks: DataFrame) -> DataFrame:
    """Per ticker and UTC fetch date: closed-market fallbacks and ticks without a price."""
    out = ticks.groupBy("ticker", utc_date(F.col("fetch_time")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        _count_if(_closed()).alias("n_closed"),
        _count_if(~is_price("close")).alias("n_no_price"),
    )
    return out.withColumn("closed_share", F.col("n_closed") / F.col("n_ticks"))


def stale_ticker_report(ticks: DataFrame) -> DataFrame:
    """Per ticker: last poll, last bar time, last open tick and minutes since it.

    The newest poll overall is a scalar subquery, evaluated once.
    """
    newest = ticks.select(F.max("fetch_time")).scalar()
    per = ticks.groupBy("ticker").agg(
        F.max("fetch_time").alias("last_fetch_time"),
        F.max("datetime").alias("last_datetime"),
        F.max(F.when(_open(), F.col("datetime"))).alias("last_open_datetime"),
    )
    gap = F.unix_micros(newest) - F.unix_micros("last_open_datetime")
    return per.withColumn("minutes_since_open", F.floor(gap / F.lit(60_000_000)).cast("long"))


def watchlist_coverage(watchlist: DataFrame, bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Per distinct watched ticker: newest bar time, whether it has a close, newest daily date."""
    watch = watchlist.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_watch_rows"))
    newest_bar = bars.where(F.col("datetime").isNotNull()).groupBy("ticker").agg(
        F.max(F.struct(F.col("datetime"), is_price("close").alias("has"))).alias("b"))
    newest_day = daily.groupBy("ticker").agg(F.max("date").alias("last_daily_date"))
    joined = watch.join(newest_bar, "ticker", "left").join(newest_day, "ticker", "left")
    return joined.select(
        "ticker",
        F.col("b.datetime").alias("last_bar_time"),
        F.col("b.has").alias("last_bar_has_close"),
        "last_daily_date",
        "n_watch_rows",
    )


def bar_revision_report(bars: DataFrame) -> DataFrame:
    """Bars delivered more than once: copies, distinct versions, close range."""
    fields = ["open", "high", "low", "close", "volume"]
    versions = bars.groupBy("ticker", "datetime", *fields).agg(F.count(F.lit(1)).alias("copies"))
    per = versions.groupBy("ticker", "datetime").agg(
        F.sum("copies").alias("n_copies"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min(nan_to_null("close")).alias("min_close"),
        F.max(nan_to_null("close")).alias("max_close"),
    )
    return per.where(F.col("n_copies") > 1)


def approx_close_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per ticker and UTC date of datetime: exact count, approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, with rank
    error at most n / accuracy, so a heavy ticker-day costs bounded memory.
    """
    priced = ticks.where(F.col("datetime").isNotNull() & is_price("close"))
    q = F.percentile_approx("close", [0.5, 0.95], accuracy)
    return priced.groupBy("ticker", utc_date(F.col("datetime")).alias("date")).agg(
        F.count(F.lit(1)).alias("n_closes"), q.alias("q")
    ).select("ticker", "date", "n_closes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_tickers(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC fetch date: rows, and HyperLogLog estimates of distinct and open tickers."""
    return ticks.groupBy(utc_date(F.col("fetch_time")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ticker", rsd).alias("n_tickers"),
        F.approx_count_distinct(F.when(_open(), F.col("ticker")), rsd).alias("n_open_tickers"),
    )


def market_sessions(ticks: DataFrame) -> DataFrame:
    """Unbroken stretches of polls that found a ticker's market open, or closed.

    Rows of one poll are combined first (open if any says so), so the step that
    orders a ticker's polls grows with the time span, not with its ticks.
    """
    polls = ticks.groupBy("ticker", "fetch_time").agg(F.max("market_status").alias("market_status"))
    in_order = Window.partitionBy("ticker").orderBy("fetch_time")
    turned = polls.withColumn("turn", (F.col("market_status") != F.lag("market_status").over(in_order)).cast("int"))
    numbered = turned.withColumn("stretch", F.sum(F.coalesce("turn", F.lit(0))).over(in_order))
    return numbered.groupBy("ticker", "stretch").agg(
        F.max("market_status").alias("market_status"),
        F.min("fetch_time").alias("first_poll"),
        F.max("fetch_time").alias("last_poll"),
        F.count("*").alias("n_polls"),
    ).drop("stretch")
