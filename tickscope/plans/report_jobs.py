"""Data-quality reports over the tick log and the bar feeds."""

from __future__ import annotations

from tickscope.operators import reports as R
from tickscope.plans.metrics_jobs import ticks_of
from tickscope.session import use_utc
from tickscope.sources.tables import read_table


def repeated_poll_report_job(spark, base):
    """How often the log repeats rows or re-logs the same bar, per ticker."""
    return R.repeated_poll_report(ticks_of(spark, base))


def late_tick_report_job(spark, base, delay_minutes: int = 10):
    """Ticks lagging their poll by more than the lateness allowance, per ticker and day."""
    return R.late_tick_report(ticks_of(spark, base), delay_minutes * 60_000_000)


def fallback_tick_share_job(spark, base):
    """Closed-market fallbacks and priceless ticks per ticker and day."""
    return R.fallback_tick_share(ticks_of(spark, base))


def stale_ticker_report_job(spark, base):
    """Tickers that stopped updating, against the newest poll overall."""
    return R.stale_ticker_report(ticks_of(spark, base))


def watchlist_coverage_job(spark, base):
    """Which watched tickers have intraday and daily data."""
    use_utc(spark)
    return R.watchlist_coverage(read_table(spark, base, "watchlist"),
                                read_table(spark, base, "minute_bars"),
                                read_table(spark, base, "daily_bars"))


def bar_revision_report_job(spark, base):
    """Intraday bars delivered more than once, and whether they were revised."""
    use_utc(spark)
    return R.bar_revision_report(read_table(spark, base, "minute_bars"))


def approx_close_quantiles_job(spark, base):
    """Approximate daily median and 95th percentile of closes per ticker."""
    return R.approx_close_quantiles(ticks_of(spark, base))


def approx_distinct_tickers_job(spark, base):
    """Approximate distinct tickers (all and open) per fetch day."""
    return R.approx_distinct_tickers(ticks_of(spark, base))


def market_sessions_job(spark, base):
    """When each ticker's market opened and closed, as the polls saw it."""
    return R.market_sessions(ticks_of(spark, base))
