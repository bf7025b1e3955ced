"""Backfill, late-tick merges, extracts and the dashboard refresh over stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickscope.operators.metrics import metrics_table, window_metrics
from tickscope.plans import dashboard_jobs as D
from tickscope.plans import metrics_jobs as M
from tickscope.schemas import METRICS_COLUMNS
from tickscope.session import fresh_dir
from tickscope.sources import versions
from tickscope.sources.csv import read_metrics_extract
from tickscope.sources.files import names_in
from tests.frames import data_dir, diff, spark_rows

HOUR = 3_600_000_000


def rows_of(df, cols):
    return spark_rows(df.select(*cols))[1]


def test_backfill_replaces_only_its_range_and_is_idempotent(spark):
    base = data_dir("sf0.001")
    ticks = M.ticks_of(spark, base)
    path = fresh_dir(spark, "metrics")
    full = metrics_table(ticks)
    M.write_metrics(full, path)
    start, end = M.default_backfill_range(ticks)
    in_range = (F.unix_micros("window_start") >= start) & (F.unix_micros("window_start") < end)
    # Corrupt the stored range, then backfill it twice.
    stored = versions.read(spark, path)
    broken = stored.withColumn("avg_price", F.when(in_range, F.lit(-1.0)).otherwise(F.col("avg_price")))
    rewrite = fresh_dir(spark, "metrics")
    versions.replace(broken, rewrite, "date")
    M.backfill_range(spark, ticks, rewrite, start, end)
    once = rows_of(versions.read(spark, rewrite), METRICS_COLUMNS)
    M.backfill_range(spark, ticks, rewrite, start, end)
    twice = rows_of(versions.read(spark, rewrite), METRICS_COLUMNS)
    assert diff(once, twice) == []
    assert diff(once, rows_of(full, METRICS_COLUMNS)) == []


def test_merge_leaves_table_equal_to_full_recompute(spark):
    base = data_dir("sf0.001")
    ticks = M.ticks_of(spark, base)
    lo, hi = ticks.agg(F.unix_micros(F.min("fetch_time")), F.unix_micros(F.max("fetch_time"))).first()
    cut = (lo + hi) // 2
    path = fresh_dir(spark, "partials")
    first = M._stored_partials(ticks.where(F.unix_micros("fetch_time") < cut), "5 minutes", "1 minute")
    versions.replace(first.withColumn("date", F.to_date("window_start")), path, "date")
    report = M.merge_late_ticks(spark, path, ticks.where(F.unix_micros("fetch_time") >= cut))
    assert set(r["action"] for r in report.collect()) <= {"insert", "update"}
    cols = ["window_start", "ticker", "avg_price", "volatility", "market_status"]
    after = rows_of(versions.read(spark, path), cols)
    assert diff(after, rows_of(window_metrics(ticks), cols)) == []


def test_extract_folder_without_parts_is_empty(spark):
    root = fresh_dir(spark, "extract")
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(local)
    with open(os.path.join(local, "notes.txt"), "w") as fh:
        fh.write("not a part\n")
    assert read_metrics_extract(spark, root).count() == 0


def test_dashboard_refresh_writes_every_output(spark):
    outputs = D.dashboard_refresh(spark, data_dir("sf0.001"))
    assert {"tickers", "snapshot", "top_gainers", "top_losers", "alert_messages", "compare",
            "volatility_bars", "heatmap", "recent"} <= set(outputs)
    n_tickers = outputs["tickers"].count()
    assert outputs["snapshot"].count() == n_tickers
    assert outputs["heatmap"].columns == ["window_start", "ticker", "pct_change"]


def test_backfill_clears_windows_whose_ticks_were_withdrawn(spark):
    ticks = M.ticks_of(spark, data_dir("sf0.001"))
    path = fresh_dir(spark, "metrics")
    M.write_metrics(metrics_table(ticks), path)
    M.backfill_range(spark, ticks.limit(0), path, "2026-01-01", "2027-01-01")
    assert versions.read(spark, path).count() == 0


def test_dashboard_tables_keep_values_and_order(spark):
    base = data_dir("sf0.001")
    history = D.ticker_history_job(spark, base).collect()
    newest = D.newest_history_job(spark, base).collect()
    assert [r["Time"] for r in newest] == [r["window_start"] for r in reversed(history)]
    export = D.ticker_export_job(spark, base).collect()
    assert [(r["Time"], r["Average Price"]) for r in export] == [(r["window_start"], r["avg_price"]) for r in history]
    prices = [r["Avg Price"] for r in D.snapshot_table_job(spark, base).collect() if r["Avg Price"] is not None]
    assert prices and prices == sorted(prices, reverse=True)


def test_old_results_go(spark):
    table = fresh_dir(spark, "table")
    for i in range(6):
        versions.replace(spark.range(i), table)
    assert versions.read(spark, table).count() == 5
    assert len(names_in(f"{table}/rows")) == 2
