"""Sliding-window price metrics and percent change.

Ticks are first reduced to one row per ticker and time bucket (the greatest
common step of window size and slide): count, exact decimal sum of closes,
and the sum of squared deviations (M2), combined map-side. Buckets are then
shuffled once by ticker and hour span of window start, assigned inside each
partition to every window that contains them, and combined with the parallel
variance formula around an anchor price of the window. Raw ticks are never
copied once per window, and the mean does not depend on the order in which
rows arrive. Rows without an event time count in no window.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.prices import TOTAL_DECIMAL, as_price_decimal, exact_mean, nan_to_null
from tickscope.functions.times import duration_micros
from tickscope.schemas import METRICS_COLUMNS, WINDOW_METRICS_COLUMNS

DEFAULT_SIZE = "5 minutes"
DEFAULT_SLIDE = "1 minute"


def bucket_stats(ticks: DataFrame, step_micros: int, keys=()) -> DataFrame:
    """Per ticker and epoch-aligned bucket of ``step_micros``: partial aggregates.

    Columns: ticker, bucket (micros since epoch), any extra ``keys``, n_rows,
    n, total, m2, status and mean (exact mean of the bucket's closes).
    """
    keys = list(keys)
    t = ticks.where(F.col("datetime").isNotNull()).select(
        "ticker", "datetime", nan_to_null("close").alias("close"), "market_status", *keys)
    us = F.unix_micros("datetime")
    return (
        t.withColumn("bucket", us - F.pmod(us, F.lit(step_micros)))
        .groupBy("ticker", "bucket", *keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("close").alias("n"),
            F.sum(as_price_decimal("close")).alias("total"),
            F.coalesce(F.var_pop("close") * F.count("close"), F.lit(0.0)).alias("m2"),
            F.max("market_status").alias("status"),
        )
        .withColumn("mean", exact_mean("total", "n"))
    )


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _combine(x: Column, y: Column) -> Column:
    """Sum of squared deviations of two merged partials with prices, over the prices as stored (doubles).

    Deviations are taken from an anchor price a, the partial mean closest to
    the overall mean: M2 = sum(m2_b + n_b * d_b^2) - (sum(n_b * d_b))^2 / n with
    d_b = mean_b - a, exact in double arithmetic for nearby prices.
    """
    x, y = (F.struct(p["n"].alias("n"), p["total"].alias("total"), p["m2"].alias("m2")) for p in (x, y))

    def part(p):
        return F.struct(p["n"].cast("double").alias("n"), exact_mean(p["total"], p["n"]).alias("mean"), p["m2"].alias("m2"))

    def anchored(p):
        rough = (p["a"]["n"] * p["a"]["mean"] + p["b"]["n"] * p["b"]["mean"]) / (p["a"]["n"] + p["b"]["n"])
        return _with(rough, lambda r: F.least(*[F.struct(F.abs(p[k]["mean"] - r).alias("d"), p[k]["mean"].alias("m")) for k in "ab"])["m"])

    def deviations(p, anchor):
        d, e = p["a"]["mean"] - anchor, p["b"]["mean"] - anchor
        s1 = p["a"]["n"] * d + p["b"]["n"] * e
        s2 = p["a"]["m2"] + p["a"]["n"] * d * d + p["b"]["m2"] + p["b"]["n"] * e * e
        return F.greatest(s2 - s1 * s1 / (p["a"]["n"] + p["b"]["n"]), F.lit(0.0))

    # The lesser one first: a fixed order, whatever order the partials arrived in.
    pair = F.struct(part(F.least(x, y)).alias("a"), part(F.greatest(x, y)).alias("b"))
    return _with(pair, lambda p: _with(anchored(p), lambda anchor: deviations(p, anchor)))


def window_partials(ticks: DataFrame, size: str = DEFAULT_SIZE,
                    slide: str = DEFAULT_SLIDE, keys=(), counts_in=None, few: bool = False) -> DataFrame:
    """Mergeable per-window aggregates: ticker, start (micros), n_ticks, n, total, m2, status.

    Windows are [s, s+size) with s a multiple of ``slide`` since the epoch;
    only windows holding a tick give a row. ``keys`` are extra tick columns
    carried to the bucket level, and ``counts_in(start, end)`` (micros) may
    decide per bucket and window whether its ticks count. Two partial rows of the same
    window merge with :func:`merge_partials`, so a stored table can absorb
    late ticks without rereading earlier ones.
    """
    step = bucket_micros(size, slide)
    return partials_from_buckets(bucket_stats(ticks, step, keys), size, slide, counts_in, few)


def bucket_micros(size: str, slide: str) -> int:
    """Bucket width: the greatest common step of window size and slide."""
    return gcd(duration_micros(size), duration_micros(slide))


def partials_from_buckets(buckets: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE,
                          counts_in=None, few: bool = False) -> DataFrame:
    """Window partials from bucket partials (see :func:`bucket_stats` for the columns).

    Window starts are grouped into spans of at least an hour (a multiple of
    the slide, no shorter than the window). Buckets are shuffled once by
    (ticker, span); a bucket is sent to the previous span as well only when
    some window starting there still covers it, so the shuffle carries little
    more than one copy of each bucket rather than one per window. Expanding
    buckets into windows, choosing each window's anchor price and summing then
    all happen within a (ticker, span) partition. There are as many partitions as
    the session sets, or only as many as the buckets need if they may be ``few``.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    per = -(-size_us // slide_us)  # windows a bucket can fall in
    span_us = max(size_us, 3_600_000_000)
    span_us = -(-span_us // slide_us) * slide_us

    first_start = F.col("bucket") - F.lit(size_us - 1)  # earliest start of a window holding the bucket
    g_hi = F.floor(F.col("bucket") / F.lit(span_us))
    g_lo = F.floor(first_start / F.lit(span_us))
    spans = buckets.withColumn("span", F.explode(F.array_distinct(F.array(g_lo, g_hi))))
    parts = [] if few else [int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
    spans = spans.repartition(*parts, "ticker", "span")

    top = F.col("bucket") - F.pmod(F.col("bucket"), F.lit(slide_us))
    if per == 1:
        starts = spans.withColumn("start", top)
    else:
        starts = spans.withColumn(
            "start",
            F.explode(F.sequence(top - F.lit((per - 1) * slide_us), top, F.lit(slide_us))),
        ).where(F.col("start") > F.col("bucket") - F.lit(size_us))
    starts = starts.where(F.floor(F.col("start") / F.lit(span_us)) == F.col("span"))
    if counts_in is not None:
        starts = starts.where(counts_in(F.col("start"), F.col("start") + F.lit(size_us)))
    # Deviations are taken from an anchor price a, the bucket mean closest to
    # the window's mean: for nearby prices mean_b - a is exact in double
    # arithmetic, and M2 = sum(m2_b + n_b d_b^2) - (sum(n_b d_b))^2 / n then
    # carries no cancellation from the price level or from outliers.
    w = Window.partitionBy("ticker", "span", "start")
    nd_b = F.col("n").cast("double")
    rough = F.sum(nd_b * F.col("mean")).over(w) / F.sum(nd_b).over(w)
    starts = starts.withColumn("_rough", rough)
    ref = F.min(F.when(F.col("n") > 0, F.struct(F.abs(F.col("mean") - F.col("_rough")).alias("d"),
                                                 F.col("mean").alias("m")))).over(w)["m"]
    dev = F.coalesce(F.col("mean") - F.col("anchor"), F.lit(0.0))
    nd = F.col("n").cast("double")
    agg = starts.withColumn("anchor", ref).groupBy("ticker", "span", "start").agg(
        F.sum("n_rows").alias("n_ticks"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum(nd * dev).alias("s1"),
        F.sum(F.col("m2") + nd * dev * dev).alias("s2"),
        F.max("status").alias("status"),
    )
    m2 = F.when(F.col("n") > 0, F.greatest(
        F.col("s2") - F.col("s1") * F.col("s1") / F.col("n").cast("double"), F.lit(0.0)))
    return agg.select("ticker", "start", "n_ticks", "n", "total",
                      F.coalesce(m2, F.lit(0.0)).alias("m2"), "status")


def merge_partials(a: str, b: str) -> list[Column]:
    """Expressions merging two partial structs ``a`` and ``b`` (either may be null)."""
    x, y = F.col(a), F.col(b)
    n = F.coalesce(x["n"], F.lit(0)) + F.coalesce(y["n"], F.lit(0))
    total = F.when(x["total"].isNull(), y["total"]).when(y["total"].isNull(), x["total"]) \
        .otherwise(x["total"] + y["total"])
    return [
        (F.coalesce(x["n_ticks"], F.lit(0)) + F.coalesce(y["n_ticks"], F.lit(0))).alias("n_ticks"),
        n.alias("n"),
        total.cast(TOTAL_DECIMAL).alias("total"),
        F.when((x["n"] > 0) & (y["n"] > 0), _combine(x, y)).when(x["n"] > 0, x["m2"]).when(y["n"] > 0, y["m2"])
        .otherwise(F.lit(0.0)).alias("m2"),
        F.greatest(x["status"], y["status"]).alias("status"),
    ]


def finish_partials(partials: DataFrame, size: str = DEFAULT_SIZE,
                    keep_partials: bool = False, carry=()) -> DataFrame:
    """Window metrics from partial aggregates; ``carry`` names columns passed through."""
    size_us = duration_micros(size)
    cols = [
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + F.lit(size_us)).alias("window_end"),
        "ticker",
        exact_mean("total", "n").alias("avg_price"),
        F.when(F.col("n") >= 2, F.sqrt(F.col("m2") / (F.col("n") - 1).cast("double")))
        .alias("volatility"),
        F.col("status").cast("int").alias("market_status"),
    ]
    if keep_partials:
        cols += ["n_ticks", "n", "total", "m2", "status", "start"]
    else:
        cols += ["n_ticks"]
    return partials.select(*cols, *carry)


def window_metrics(ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE,
                   with_counts: bool = False) -> DataFrame:
    """Per ticker and window [s, s+size), s a multiple of ``slide`` since the epoch.

    avg_price is the exact mean of non-null closes, volatility their sample
    standard deviation (null below two values), market_status the greatest
    status. Only windows holding a tick give a row. NaN closes count as null.
    """
    out = finish_partials(window_partials(ticks, size, slide), size)
    cols = WINDOW_METRICS_COLUMNS + (["n_ticks"] if with_counts else [])
    return out.select(*cols)


def pct_change(avg: Column, prev: Column) -> Column:
    """100 * (avg - prev) / prev; null if either is null or prev is zero."""
    return F.when(prev != 0, (F.lit(100.0) * (avg - prev)) / prev)


def with_pct_change(metrics: DataFrame) -> DataFrame:
    """Adds pct_change against the ticker's nearest earlier window that has a row.

    Gaps are skipped over, not filled. Partitioned by ticker only: a ticker
    has at most span / slide windows, however many ticks it has.
    """
    w = Window.partitionBy("ticker").orderBy("window_start")
    return (
        metrics.withColumn("_prev", F.lag("avg_price").over(w))
        .withColumn("pct_change", pct_change(F.col("avg_price"), F.col("_prev")))
        .drop("_prev")
    )


def metrics_table(ticks: DataFrame, size: str = DEFAULT_SIZE,
                  slide: str = DEFAULT_SLIDE) -> DataFrame:
    """The dashboard's metrics: window metrics with percent change, no window_end."""
    return with_pct_change(window_metrics(ticks, size, slide)).select(*METRICS_COLUMNS)


def tumbling_metrics(ticks: DataFrame, size: str = "1 minute") -> DataFrame:
    """Non-overlapping windows (size == slide), with the number of ticks in each."""
    m = window_metrics(ticks, size, size, with_counts=True)
    return m.select("window_start", "ticker", "avg_price", "volatility", "market_status",
                    "n_ticks")
