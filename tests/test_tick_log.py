"""Compaction of the tick log and silence alarms, on hand-written ticks."""

import random
from datetime import datetime, timedelta

import pytest

from tickscope.schemas import TICK_SCHEMA
from tickscope.session import fresh_dir
from tickscope.sources import tick_log, versions
from tickscope.sources.csv import append_ticks
from tickscope.streaming.silence import add_polls, silence_alarms
from tests.frames import spark_rows

START = datetime(2024, 3, 1, 23, 50)


def polls(spark, *rows):
    """Ticks of (ticker, minutes after the start, close)."""
    times = [(t, START + timedelta(minutes=m), c) for t, m, c in rows]
    return spark.createDataFrame([(None, c, None, c, c, None, t, at, 1) for t, at, c in times], TICK_SCHEMA)


def texts(df):
    return sorted(map(str, df.collect()))


def test_compaction_keeps_every_tick_and_can_be_repeated(spark, monkeypatch):
    log, store = fresh_dir(spark, "log"), fresh_dir(spark, "store")
    first = polls(spark, ("A", 0, 1.5), ("A", 0, 1.5), (" a", 1, float("nan")), ("b ", 1, None), ("A", 20, 0.1 + 0.2))
    append_ticks(first.coalesce(1), log)
    expected = texts(first)
    with monkeypatch.context() as m:  # the run stops after it has written, before it switches
        m.setattr(versions, "switch", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tick_log.compact(spark, log, store)
    assert texts(tick_log.read_log(spark, log, store)) == expected and tick_log.taken_files(store) == []
    report = tick_log.compact(spark, log, store)
    assert sorted((r.fetch_date.day, r.files_before, r.files_after, r.n_rows) for r in report.collect()) == [(1, 1, 1, 4), (2, 1, 1, 1)]
    assert texts(tick_log.read_log(spark, log, store)) == expected

    late = polls(spark, ("B", 2, 7.0), ("A", 0, 1.5))
    append_ticks(late.coalesce(1), log)
    expected = sorted(expected + texts(late))
    assert texts(tick_log.read_log(spark, log, store)) == expected
    for before in (2, 1):
        report = {r.fetch_date.day: r for r in tick_log.compact(spark, log, store).collect()}
        assert (report[1].files_before, report[1].files_after, report[1].n_rows, report[2].n_rows) == (before, 1, 6, 1)
        assert texts(tick_log.read_log(spark, log, store)) == expected
    assert len(tick_log.taken_files(store)) == 2


def test_large_days_get_several_files_and_missing_times_stay(spark):
    log, store = fresh_dir(spark, "log"), fresh_dir(spark, "store")
    timeless = spark.createDataFrame([(None,) * 6 + ("A", None, 0)], TICK_SCHEMA)
    append_ticks(polls(spark, *[("A", -i, float(i)) for i in range(50)]).union(timeless), log)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # Spark would join files this small
    rows = {r.fetch_date: r for r in tick_log.compact(spark, log, store, ticks_per_file=10).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 1 < rows[START.date()].files_after <= 6 and rows[START.date()].n_rows == 50
    assert rows[None].n_rows == 1 and tick_log.read_log(spark, log, store).count() == 51


def test_an_empty_log_stays_empty(spark):
    log, store = fresh_dir(spark, "log"), fresh_dir(spark, "store")
    assert tick_log.compact(spark, log, store).count() == tick_log.read_log(spark, log, store).count() == 0


def test_silences_do_not_depend_on_order_or_grouping(spark):
    random.seed(5)
    rows = [(t, random.choice([0, 400, 1500]) + random.randint(0, 90), 1.0) for t in ("A", "a", "B ") for _ in range(25)]
    rows += [("C", 10, None), ("A", 1600, 1.0), ("A", 1600, 1.0)]
    expected = set()
    for t in {r[0] for r in rows}:
        times = sorted({m for x, m, _ in rows if x == t})
        expected |= {(t, a, b) for a, b in zip(times, times[1:]) if b - a > 10}
        expected |= {(t, times[-1], None)} if 1600 - times[-1] > 10 else set()
    random.shuffle(rows)
    path = fresh_dir(spark, "polls")
    for i in range(0, len(rows), 20):
        for _ in range(1 + (i == 20)):  # one batch arrives twice
            add_polls(spark, path, polls(spark, *rows[i : i + 20]))
    minutes = lambda at: at and (at - START) // timedelta(minutes=1)
    found = [(t, minutes(a), minutes(b)) for t, a, b in spark_rows(silence_alarms(spark, path))[1]]
    assert len(found) == len(expected) and set(found) == expected


def test_an_alarm_is_raised_while_the_ticker_is_silent_and_closed_later(spark):
    path = fresh_dir(spark, "polls")
    add_polls(spark, path, polls(spark, ("A", 0, 1.0), ("B", 10, 1.0)))
    assert silence_alarms(spark, path).count() == 0  # exactly the limit is no silence
    add_polls(spark, path, polls(spark, ("B", 11, 1.0)))
    assert [(r.ticker, r.resumed_at) for r in silence_alarms(spark, path).collect()] == [("A", None)]
    add_polls(spark, path, polls(spark, ("A", 15, 1.0)))
    assert [(r.ticker, r.resumed_at is None) for r in silence_alarms(spark, path).collect()] == [("A", False)]
    add_polls(spark, path, polls(spark, ("A", 8, 1.0)))  # a late poll ends the silence in hindsight
    assert silence_alarms(spark, path).count() == 0
    with pytest.raises(ValueError):
        add_polls(spark, path, polls(spark, ("A", 16, 1.0)), "5 minutes")
