"""Two-decimal text, metric lines, alerts, trends and movers."""

import datetime as dt

from pyspark.sql import functions as F

from tickscope.functions.text import encode_line, two_decimals
from tickscope.operators.lines import decode_metric_lines, latest_metric_revisions, malformed_metric_lines
from tickscope.operators.views import (
    alert_messages, latest_snapshot, price_alerts, top_gainers, top_losers, trend_direction,
    volatility_alerts,
)
from tickscope.schemas import METRICS_SCHEMA


def test_two_decimals_round_the_binary_value_half_even(spark):
    values = [0.125, 2.675, 1.005, -0.001, 12345.5, None, 1234567.891]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(two_decimals("x")).collect()]
    assert got == ["0.12", "2.67", "1.00", "-0.00", "12345.50", None, "1234567.89"]


def metrics_rows(spark, rows):
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def test_encode_lines(spark):
    t = dt.datetime(2024, 1, 2, 9, 56)
    df = metrics_rows(spark, [(t, "AAA", 100.0, None, None, 1),
                              (t + dt.timedelta(minutes=1), "AAA", 101.0, 1.41421356, 1.0, 1),
                              (t, "B", None, None, None, None)])
    got = sorted(r[0] for r in df.select(encode_line()).collect())
    assert got == ["2024-01-02 09:56:00,AAA,100.00,—,—,1",
                   "2024-01-02 09:56:00,B,—,—,—,—",
                   "2024-01-02 09:57:00,AAA,101.00,1.41,1.00%,1"]


def test_decode_lines_and_newest_revision(spark):
    t0 = dt.datetime(2024, 1, 2, 10, 0)
    lines = [
        (0, t0, "2024-01-02 09:56:00,AAA,100.00,—,—,1"),
        (1, t0 + dt.timedelta(minutes=1), "2024-01-02 09:56:00,AAA,100.50,0.71,—,1"),
        (1, t0 + dt.timedelta(minutes=1), "2024-01-02 09:57:00, aaa,101.00,1.41,-0.00%,0"),
        (1, t0 + dt.timedelta(minutes=1), ""),
        (1, t0 + dt.timedelta(minutes=1), "2024-01-02 09:5"),
        (1, t0 + dt.timedelta(minutes=1), "2024-01-02 09:58:00,AAA,1.00,2.00,3.00,1"),
        (0, t0 + dt.timedelta(minutes=2), "2024-01-02 09:56:00,AAA,99.00,—,—,1"),
    ]
    df = spark.createDataFrame(lines, "batch_id long, received_at timestamp, line string")
    decoded = decode_metric_lines(df)
    assert decoded.count() == 4
    bad = sorted(r["line"] for r in malformed_metric_lines(df).collect())
    assert bad == ["2024-01-02 09:5", "2024-01-02 09:58:00,AAA,1.00,2.00,3.00,1"]
    zero = decoded.where(F.col("ticker") == " aaa").first()
    assert zero["pct_change"] == 0.0 and str(zero["pct_change"]) == "0.0"
    newest = {(r["window_start"].minute, r["ticker"]): r for r in latest_metric_revisions(df).collect()}
    assert newest[(56, "AAA")]["avg_price"] == 99.0


def test_alerts_trend_and_movers(spark):
    t = dt.datetime(2024, 1, 2, 10, 0)
    rows = [(t, "A", 1.0, 5.0, 2.0, 1), (t, "B", 1.0, 5.01, 2.01, 1), (t, "C", 1.0, None, -2.0, 1),
            (t, "D", 1.0, 0.0, -2.01, 1), (t, "E", 1.0, 9.0, 0.0, 1),
            (t, "F", 1.0, float("nan"), -0.0, 1), (t, "G", 1.0, 1.0, None, 1)]
    snap = latest_snapshot(metrics_rows(spark, rows))
    pa = {r["ticker"]: r["price_alert"] for r in price_alerts(snap).collect()}
    va = {r["ticker"]: r["volatility_alert"] for r in volatility_alerts(snap).collect()}
    tr = {r["ticker"]: r["trend"] for r in trend_direction(snap).collect()}
    assert pa == {"A": None, "B": "surge", "C": None, "D": "drop", "E": None, "F": None, "G": None}
    assert va == {"A": False, "B": True, "C": False, "D": False, "E": True, "F": False, "G": False}
    assert tr == {"A": "up", "B": "up", "C": "down", "D": "down", "E": "up", "F": "up", "G": "down"}
    gain = [(r["position"], r["ticker"]) for r in top_gainers(snap).collect()]
    lose = [(r["position"], r["ticker"]) for r in top_losers(snap).collect()]
    assert sorted(gain) == [(1, "B"), (2, "A"), (3, "E")]
    assert sorted(lose) == [(1, "D"), (2, "C"), (3, "E")]
    msgs = sorted((r["ticker"], r["kind"], r["message"]) for r in alert_messages(snap).collect())
    assert msgs == [("B", "surge", "Price surge: 2.01%!"),
                    ("B", "volatility", "High volatility detected: 5.01"),
                    ("D", "drop", "Price drop alert: -2.01% in the last interval."),
                    ("E", "volatility", "High volatility detected: 9.00")]


def test_snapshot_keeps_newest_whole_row(spark):
    t = dt.datetime(2024, 1, 2, 10, 0)
    rows = [(t, "A", 1.0, 1.0, 1.0, 1), (t + dt.timedelta(minutes=1), "A", None, None, None, 0),
            (t, "B", 2.0, None, 3.0, 1)]
    snap = {r["ticker"]: r for r in latest_snapshot(metrics_rows(spark, rows)).collect()}
    assert snap["A"]["avg_price"] is None and snap["A"]["market_status"] == 0
    assert snap["B"]["pct_change"] == 3.0


def test_history_export_labels_and_order(spark):
    from tickscope.operators.views import history_table, newest_first, union_metrics
    t = dt.datetime(2024, 1, 2, 10, 0)
    a = metrics_rows(spark, [(t, "A", 1.0, None, None, 0), (t + dt.timedelta(minutes=1), "A", 2.0, 0.5, 100.0, 1)])
    b = metrics_rows(spark, [(t, "A", 1.0, None, None, 0)]).drop("pct_change")
    both = union_metrics(a, b)
    assert both.count() == 3 and both.where(F.col("pct_change").isNull()).count() == 2
    rows = newest_first(history_table(a)).collect()
    assert [r["Market Status"] for r in rows] == ["Open", "Closed"]
    assert rows[0]["Percent Change"] == 100.0 and rows[0].asDict().keys() >= {"Time", "ticker", "Average Price"}
