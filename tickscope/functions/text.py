"""Two-decimal text and the six-field metric line.

A metric line is ``window_start,ticker,avg_price,volatility,pct_change%,status``
with the start as ``yyyy-MM-dd HH:mm:ss`` UTC, numbers to two decimals and an
em dash for a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickscope.functions.prices import col_of

# The placeholder printed for a missing value (U+2014 EM DASH).
MISSING = "—"
LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# CSV extracts write instants with their offset (yyyy-MM-dd'T'HH:mm:ss.SSSXXX).
EXTRACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def two_decimals(x) -> Column:
    """Round the double's exact binary value to two decimals, ties to even.

    ``format_number`` rounds half-even on the exact value (2.675 -> 2.67,
    0.125 -> 0.12, -0.001 -> -0.00); only its grouping commas are removed.
    Null stays null.
    """
    return F.regexp_replace(F.format_number(col_of(x), 2), ",", "")


def metric_text(x, suffix: str = "") -> Column:
    """Two decimals plus an optional suffix, or a bare em dash for null."""
    t = two_decimals(x)
    if suffix:
        t = F.concat(t, F.lit(suffix))
    return F.coalesce(t, F.lit(MISSING))


def status_text(status) -> Column:
    return F.coalesce(col_of(status).cast("string"), F.lit(MISSING))


def encode_line(window_start="window_start", ticker="ticker", avg_price="avg_price",
                volatility="volatility", pct_change="pct_change",
                market_status="market_status") -> Column:
    """The six-field line for one metrics row (session time zone must be UTC)."""
    return F.concat_ws(
        ",",
        F.coalesce(F.date_format(col_of(window_start), LINE_TIME_FORMAT), F.lit(MISSING)),
        F.coalesce(col_of(ticker), F.lit("")),
        metric_text(avg_price),
        metric_text(volatility),
        metric_text(pct_change, "%"),
        status_text(market_status),
    )


def status_label(status) -> Column:
    """0 is Closed, 1 is Open, anything else null."""
    s = col_of(status)
    return F.when(s == 0, F.lit("Closed")).when(s == 1, F.lit("Open"))
