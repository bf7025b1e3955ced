"""The monitor, the kept metrics table and the repaired tick log: stops midway, repeats and odd input."""

import datetime as dt
import os

import pytest

from tickscope.operators.metrics import metrics_table
from tickscope.operators.views import alert_incidents, alerts_history, index_comovement
from tickscope.plans import dashboard_jobs as D
from tickscope.plans import stored_metrics as K
from tickscope.schemas import METRICS_COLUMNS, TICK_COLUMNS, TICK_SCHEMA
from tickscope.session import fresh_dir
from tickscope.sources import versions
from tickscope.sources.files import write_text
from tests.frames import data_dir, diff, spark_rows

HEADER = ",".join(TICK_COLUMNS)
NOON = dt.datetime(2024, 1, 2, 12)


def tick(minute, price, ticker="AAA", fetched=None):
    when = NOON + dt.timedelta(minutes=minute)
    return (when, price, price, price, price, 1.0, ticker, fetched or when, 1)


def raw_line(t):
    return ",".join("" if v is None else str(v) for v in t)


def write_raw(folder, name, ticks, *others):
    write_text(f"{folder}/{name}", "\n".join([HEADER, *map(raw_line, ticks), *others]) + "\n")


def test_kept_table_counts_every_tick_once(spark, monkeypatch):
    path = fresh_dir(spark, "kept")
    slices = [[tick(0, 100.0), tick(1, 102.0)], [tick(3, 110.0), tick(0, 50.0), tick(0, 50.0)], [tick(-1500, 7.0), tick(2000, 9.0)], [(None, *tick(0, 1.0)[1:])]]
    frames = [spark.createDataFrame(s, TICK_SCHEMA) for s in slices]
    K.add_ticks(spark, path, frames[0], 0)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(versions, "switch", stop)
        with pytest.raises(OSError):
            K.add_ticks(spark, path, frames[1], 1)
    assert diff(spark_rows(K.stored_metrics(spark, path))[1], spark_rows(metrics_table(frames[0]))[1]) == []
    so_far = frames[0]
    for run, frame in enumerate(frames[1:], 1):
        so_far = so_far.union(frame)
        for _ in range(2):  # a repeated run adds nothing
            K.add_ticks(spark, path, frame, run)
        assert diff(spark_rows(K.stored_metrics(spark, path))[1], spark_rows(metrics_table(so_far))[1]) == []
    runs = {r.window_start: (r.first_run, r.last_run) for r in versions.read(spark, path).collect()}
    assert runs[NOON] == (0, 1) and runs[NOON + dt.timedelta(minutes=1)] == (0, 1) and runs[NOON + dt.timedelta(minutes=2000)] == (2, 2)


def test_slices_do_not_change_the_kept_metrics(spark):
    base = data_dir("sf0.001")
    whole, hourly = (K.incremental_metrics_job(spark, base, every).select(*METRICS_COLUMNS) for every in ("4 hours", "1 hour"))
    assert diff(spark_rows(whole)[1], spark_rows(hourly)[1]) == []


def test_a_slice_that_grows_is_completed(spark):
    ticks = [tick(m, 100.0 + m) for m in range(9)]
    path = fresh_dir(spark, "kept")
    for n in (4, 4, 9):
        K.bring_up_to_date(spark, path, spark.createDataFrame(ticks[:n], TICK_SCHEMA))
        expected = metrics_table(spark.createDataFrame(ticks[:n], TICK_SCHEMA))
        assert diff(spark_rows(K.stored_metrics(spark, path))[1], spark_rows(expected)[1]) == []


def test_views_share_one_kept_table(spark, monkeypatch):
    base, path = data_dir("sf0.001"), fresh_dir(spark, "kept")
    expected = [spark_rows(job(spark, base))[1] for job in (D.latest_snapshot_job, D.volatility_by_ticker_job)]
    spark.conf.set(D.KEPT_TABLE, path)
    try:
        first = spark_rows(D.latest_snapshot_job(spark, base))[1]
        monkeypatch.setattr(K, "add_ticks", None)  # nothing is left to add
        second = spark_rows(D.volatility_by_ticker_job(spark, base))[1]
    finally:
        spark.conf.unset(D.KEPT_TABLE)
    assert diff(first, expected[0]) == diff(second, expected[1]) == []


def test_alerts_of_overlapping_windows_are_one_incident(spark):
    changes = {0: -3.0, 4: -5.0, 8: -2.5, 13: -9.0, 14: 3.0, 15: 0.0}  # by minute; 8 and 13 don't overlap
    rows = [(NOON + dt.timedelta(minutes=m), "AAA", 1.0, 6.0 if m == 4 else None, p, 1) for m, p in changes.items()]
    metrics = spark.createDataFrame(rows, "window_start timestamp, ticker string, avg_price double, volatility double, pct_change double, market_status int")
    found = {(r.kind, (r.first_window - NOON).seconds // 60, (r.last_window - NOON).seconds // 60, r.n_alerts, r.peak) for r in alert_incidents(alerts_history(metrics)).collect()}
    assert found == {("drop", 0, 8, 3, -5.0), ("drop", 13, 13, 1, -9.0), ("surge", 14, 14, 1, 3.0), ("volatility", 4, 4, 1, 6.0)}


def test_an_index_that_never_moves_has_no_correlation(spark):
    rows = [(NOON + dt.timedelta(minutes=m), t, 1.0, None, p, 1) for m in range(4) for t, p in (("AAA", m * 1.0), ("^UP", 2.0 * m + 1), ("^FLAT", 3.0))]
    rows += [(NOON, "NEW", 1.0, None, 1.0, 1), (NOON, "SHUT", 1.0, None, 1.0, 0)]
    metrics = spark.createDataFrame(rows, "window_start timestamp, ticker string, avg_price double, volatility double, pct_change double, market_status int")
    found = {(r.ticker, r.index_ticker): (r.n_windows, r.correlation, r.beta) for r in index_comovement(metrics, ["^UP", "^FLAT", "^UP"]).collect()}
    n, correlation, beta = found.pop(("AAA", "^UP"))
    assert n == 4 and abs(correlation - 1) < 1e-12 and abs(beta - 0.5) < 1e-12
    assert found == {("AAA", "^FLAT"): (4, None, None), ("^UP", "^FLAT"): (4, None, None), ("^FLAT", "^UP"): (4, None, 0.0),
                     ("NEW", "^UP"): (1, None, None), ("NEW", "^FLAT"): (1, None, None)}


def test_few_new_ticks_take_few_tasks(spark):
    path, group, setting = fresh_dir(spark, "kept"), fresh_dir(spark, "group"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64")
    spark.sparkContext.setJobGroup(group, "")
    try:
        for run in range(2):
            K.add_ticks(spark, path, spark.createDataFrame([tick(m, 100.0 + m) for m in range(9)], TICK_SCHEMA), run)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(setting, before)
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(s) for j in seen.getJobIdsForGroup(group) for s in seen.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s and s.numCompletedTasks) < 64


def test_kept_table_tells_the_earliest_new_tick(spark):
    path, ticks = fresh_dir(spark, "kept"), spark.createDataFrame([tick(5, 1.0), tick(3, 2.0)], TICK_SCHEMA)
    first = int((NOON + dt.timedelta(minutes=3)).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert [K.add_ticks(spark, path, ticks, 0) for _ in range(2)] == [first, first]  # a repeated run too
