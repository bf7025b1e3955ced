"""Decoding the six-field metric lines a metrics job sends downstream.

A line is ``window_start,ticker,avg_price,volatility,pct_change%,market_status``
with the start as ``yyyy-MM-dd HH:mm:ss`` UTC, numbers to two decimals and an
em dash for null. Every batch of a sender re-sends all windows, so the
receiving side keeps the newest revision of each (window_start, ticker).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.text import MISSING
from tickscope.operators.metrics import with_pct_change
from tickscope.functions.times import duration_micros
from tickscope.schemas import METRICS_COLUMNS

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_RE = r"^[+-]?[0-9]+$"
LINE_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _number(field: Column, pattern: str = DECIMAL_RE, cast: str = "double"):
    """(ok, value): an em dash is null; otherwise the text must match ``pattern`` and fit the type."""
    dash = field == F.lit(MISSING)
    value = F.when(~dash & field.rlike(pattern), field.try_cast(cast))
    ok = dash | value.isNotNull()
    if cast == "double":
        value = value + F.lit(0.0)  # '-0.00' reads as zero, not negative zero
    return ok, value


def parse_metric_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``ok`` and the six typed fields to every non-empty line.

    A line is well formed when it has exactly six comma-separated fields, the
    start parses, the numbers are plain decimals or an em dash, pct_change
    ends in '%' unless it is a bare em dash, and the status is an integer or
    an em dash.
    """
    f = F.split(F.col(line_col), ",", -1)
    n = F.size(f)
    ws_text = F.get(f, 0)
    ws = F.when(ws_text.rlike(LINE_TIME_RE),
                F.try_to_timestamp(F.concat(ws_text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    avg_ok, avg = _number(F.get(f, 2))
    vol_ok, vol = _number(F.get(f, 3))
    pct_text = F.get(f, 4)
    pct_dash = pct_text == F.lit(MISSING)
    pct_body = F.regexp_extract(pct_text, r"^(.*)%$", 1)
    pct_ok = pct_dash | (pct_text.endswith("%") & pct_body.rlike(DECIMAL_RE))
    pct = F.when(~pct_dash & pct_ok, pct_body.cast("double") + F.lit(0.0))
    st_ok, st = _number(F.get(f, 5), INTEGER_RE, "int")
    ok = (n == 6) & ws.isNotNull() & avg_ok & vol_ok & pct_ok & st_ok
    return (
        lines.where(F.col(line_col) != "")
        .withColumn("ok", F.coalesce(ok, F.lit(False)))
        .withColumn("window_start", ws)
        .withColumn("ticker", F.get(f, 1))
        .withColumn("avg_price", avg)
        .withColumn("volatility", vol)
        .withColumn("pct_change", pct)
        .withColumn("market_status", st)
    )


def decode_metric_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as typed rows, with batch_id and received_at; repeats kept."""
    parsed = parse_metric_lines(lines)
    return parsed.where("ok").select("batch_id", "received_at", *METRICS_COLUMNS)


def malformed_metric_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside by ``decode_metric_lines``, as received."""
    parsed = parse_metric_lines(lines)
    return parsed.where(~F.col("ok")).select("batch_id", "received_at", "line")


def newest_revisions(decoded: DataFrame) -> DataFrame:
    """Per (window_start, ticker) the row received last.

    Ties on received_at go to the greater batch_id (it restarts with the
    sender, so it cannot order rows alone), then to the greater avg_price,
    volatility and pct_change, nulls last. A grouped max over a struct: the
    revisions of a window are combined map-side.
    """
    key = F.struct("received_at", "batch_id", "avg_price", "volatility", "pct_change",
                   "market_status")
    top = decoded.groupBy("window_start", "ticker").agg(F.max(key).alias("r"))
    return top.select(
        "window_start", "ticker",
        *[F.col(f"r.{c}").alias(c) for c in ["avg_price", "volatility", "pct_change",
                                             "market_status", "received_at"]],
    )


def latest_metric_revisions(lines: DataFrame) -> DataFrame:
    return newest_revisions(decode_metric_lines(lines))


def recompute_pct_change(revisions: DataFrame) -> DataFrame:
    """Percent change from the received (two-decimal) averages, ignoring the sent value."""
    return with_pct_change(revisions.drop("pct_change")).select(*METRICS_COLUMNS)


def shown_at_refreshes(decoded: DataFrame, every: str = "10 minutes", span: str = "10 minutes") -> DataFrame:
    """What a dashboard showed at each refresh: refresh_time and the metrics it had by then.

    Refreshes happen at whole multiples of ``every`` if anything was received since
    the one before. Each shows the newest versions, received by then, of the windows
    that start at most ``span`` before the newest window seen. Of a window's versions
    only the last one before each refresh matters; it is shown until the next one
    comes, so received rows aren't copied for every refresh.
    """
    every_us, span_us, minute = duration_micros(every), duration_micros(span), duration_micros("1 minute")
    refresh = (-F.floor(-F.unix_micros("received_at") / F.lit(every_us)) * every_us).cast("long")
    rows = decoded.withColumn("refresh", refresh)
    order = F.struct("received_at", "batch_id", "avg_price", "volatility", "pct_change", "market_status")
    newest = rows.groupBy("window_start", "ticker", "refresh").agg(F.max(order).alias("r"))
    following = F.lead("refresh").over(Window.partitionBy("window_start", "ticker").orderBy("refresh"))
    versions = newest.select("window_start", "ticker", "r", F.col("refresh").alias("first"), following.alias("next"),
                             F.unix_micros(F.date_trunc("minute", "window_start")).alias("slot"))
    # One row for each refresh.
    top = F.max("top").over(Window.orderBy("refresh"))
    refreshes = rows.groupBy("refresh").agg(F.max(F.unix_micros("window_start")).alias("top")).select("refresh", top.alias("top"))
    lowest = F.col("top") - F.lit(span_us)
    slots = F.sequence(lowest - F.pmod(lowest, F.lit(minute)), F.col("top"), F.lit(minute))
    shown = refreshes.select("refresh", "top", F.explode(slots).alias("slot")).join(versions, "slot")
    start = F.unix_micros("window_start")
    shown = shown.where((F.col("refresh") >= F.col("first")) & (F.col("next").isNull() | (F.col("refresh") < F.col("next")))
                        & (start >= lowest) & (start <= F.col("top")))
    return shown.select(F.timestamp_micros("refresh").alias("refresh_time"), "window_start", "ticker",
                        *[F.col(f"r.{c}").alias(c) for c in METRICS_COLUMNS[2:]])
