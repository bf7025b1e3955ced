"""Sliding-window metrics and percent change on hand-written ticks."""

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import functions as F

from tickscope.functions.text import encode_line
from tickscope.operators.metrics import metrics_table, tumbling_metrics, window_metrics, with_pct_change
from tickscope.schemas import TICK_SCHEMA


def tick(t, close, status=1, ticker="AAA", fetch=None):
    when = dt.datetime(2024, 1, 2, *t) if t is not None else None
    return (when, close, close, close, close, 1.0, ticker, fetch or dt.datetime(2024, 1, 2, 12, 0),
            status)


def frame(spark, rows):
    return spark.createDataFrame(rows, TICK_SCHEMA)


def by_start(df):
    return {r["window_start"].strftime("%H:%M"): r for r in df.collect()}


def test_sliding_windows_match_hand_computed(spark):
    ticks = frame(spark, [tick((10, 0), 100.0), tick((10, 1), 102.0), tick((10, 2), 110.0),
                          tick((10, 3), 96.0, 0)])
    got = by_start(metrics_table(ticks))
    expected = {
        "09:56": (100, None, None, 1), "09:57": (101, 1.414214, 1, 1),
        "09:58": (104, 5.291503, 2.970297, 1), "09:59": (102, 5.887841, -1.923077, 1),
        "10:00": (102, 5.887841, 0, 1), "10:01": (102.666667, 7.023769, 0.653595, 1),
        "10:02": (103, 9.899495, 0.324675, 1), "10:03": (96, None, -6.796117, 0),
    }
    assert set(got) == set(expected)
    for k, (avg, vol, pct, st) in expected.items():
        r = got[k]
        assert math.isclose(r["avg_price"], avg, abs_tol=1e-6)
        assert (r["volatility"] is None) == (vol is None)
        if vol is not None:
            assert math.isclose(r["volatility"], vol, abs_tol=1e-6)
        assert (r["pct_change"] is None) == (pct is None)
        if pct is not None:
            assert math.isclose(r["pct_change"], pct, abs_tol=1e-6)
        assert r["market_status"] == st


def test_each_tick_lies_in_five_windows_and_window_end(spark):
    ticks = frame(spark, [tick((10, 0, 30), 1.0)])
    rows = window_metrics(ticks).orderBy("window_start").collect()
    assert len(rows) == 5
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=5) for r in rows)
    assert rows[0]["window_start"] == dt.datetime(2024, 1, 2, 9, 56)


def test_nan_null_and_missing_time(spark):
    ticks = frame(spark, [tick((10, 0), float("nan")), tick((10, 0), None), tick(None, 5.0),
                          tick((10, 0), 4.0), tick((10, 0), 4.0)])
    rows = tumbling_metrics(ticks).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["avg_price"] == 4.0 and r["volatility"] == 0.0 and r["n_ticks"] == 4


def test_window_without_prices_has_null_average(spark):
    rows = tumbling_metrics(frame(spark, [tick((10, 0), None)])).collect()
    assert rows[0]["avg_price"] is None and rows[0]["volatility"] is None


def test_tiny_and_huge_prices_average_exactly(spark):
    rows = tumbling_metrics(frame(spark, [
        tick((10, 0), 0.00000012), tick((10, 0), 0.00000014), tick((10, 1), 2e12), tick((10, 1), 4e15)]))
    got = by_start(rows)
    assert got["10:00"]["avg_price"] == 0.00000013
    assert got["10:01"]["avg_price"] == 2.001e15


def test_pct_change_skips_gaps_and_nulls(spark):
    avgs = [100.0, None, 50.0, 0.0, 10.0, 11.0]
    rows = [(dt.datetime(2024, 1, 2, 10, i * 7), "X", a) for i, a in enumerate(avgs)]
    df = spark.createDataFrame(rows, "window_start timestamp, ticker string, avg_price double")
    got = [r["pct_change"] for r in with_pct_change(df).orderBy("window_start").collect()]
    assert got[:4] == [None, None, None, -100.0]
    assert got[4] is None and math.isclose(got[5], 10.0)


def test_exact_mean_and_deviation_of_stored_doubles(spark):
    # 18.32 three times and 18.33 once: the deviation of the stored doubles lies
    # just below 0.005, so its two-decimal text is 0.00.
    closes = [18.32, 18.32, 18.32, 18.33]
    ticks = frame(spark, [tick((10, i), c) for i, c in enumerate(closes)])
    row = [r for r in window_metrics(ticks).collect()
           if r["window_start"] == dt.datetime(2024, 1, 2, 10, 0)][0]
    fx = [Fraction(c) for c in closes]
    mean = sum(fx) / 4
    exact_sd = math.sqrt(float(sum((x - mean) ** 2 for x in fx) / 3))
    assert math.isclose(row["volatility"], exact_sd, rel_tol=1e-12)
    assert row["avg_price"] == float(Fraction("18.3225"))
    line = window_metrics(ticks).where(F.col("window_start") == dt.datetime(2024, 1, 2, 10, 0)) \
        .withColumn("pct_change", F.lit(None).cast("double")).select(encode_line()).first()[0]
    assert ",18.32,0.00," in line


def test_results_do_not_depend_on_partitioning(spark):
    rows = [tick((10, i % 60), 100.0 + (i * 37 % 11) / 100, ticker=f"T{i % 3}") for i in range(300)]
    a = window_metrics(frame(spark, rows)).collect()
    b = window_metrics(frame(spark, list(reversed(rows))).repartition(7)).collect()
    key = lambda r: (r["ticker"], r["window_start"])
    a, b = sorted(a, key=key), sorted(b, key=key)
    assert [key(r) for r in a] == [key(r) for r in b]
    assert [r["avg_price"] for r in a] == [r["avg_price"] for r in b]
    for x, y in zip(a, b):
        assert (x["volatility"] is None) == (y["volatility"] is None)
        if x["volatility"] is not None:
            assert math.isclose(x["volatility"], y["volatility"], rel_tol=1e-12)


def test_hourly_profile_sizes(spark):
    ticks = frame(spark, [tick((10, 30), 1.0), tick((11, 30), 3.0)])
    rows = metrics_table(ticks, "5 hours", "1 hour").orderBy("window_start").collect()
    assert [r["window_start"].hour for r in rows] == [6, 7, 8, 9, 10, 11]
    assert rows[-2]["avg_price"] == 2.0
