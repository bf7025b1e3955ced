"""Streaming jobs over small files written by the tests, including restarts."""

import csv
import datetime as dt
import math
import os
import statistics
import uuid
from collections import defaultdict

import pytest

from tickscope.operators.lines import decode_metric_lines, latest_metric_revisions, malformed_metric_lines
from tickscope.schemas import TICK_COLUMNS, TICK_SCHEMA
from tickscope.session import shared_dir
from tickscope.sources.files import names_in

DAY = dt.datetime(2024, 1, 2)


def scratch(spark, name):
    path = shared_dir(spark)
    path = path[len("file:"):] if path.startswith("file:") else path
    out = os.path.join(path, f"test-{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(out)
    return out


def fmt(v):
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S+00:00")
    return repr(v) if isinstance(v, float) else str(v)


def write_tick_file(folder, index, rows):
    path = os.path.join(folder, f"poll-{index:03d}.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(TICK_COLUMNS)
        for r in rows:
            w.writerow([fmt(v) for v in r])
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def late_polls():
    # One ticker; the fourth poll carries a tick too late to count (10:00) and
    # one late but within the ten-minute allowance (10:25).
    polls = [
        (DAY.replace(hour=10, minute=2), [(10, 0, 100.0), (10, 1, 102.0)]),
        (DAY.replace(hour=10, minute=31), [(10, 30, 110.0)]),
        (DAY.replace(hour=10, minute=32), [(10, 31, 111.0)]),
        (DAY.replace(hour=10, minute=33), [(10, 0, 50.0), (10, 25, 105.0)]),
        (DAY.replace(hour=11, minute=1), [(11, 0, 120.0)]),
    ]
    return [[(DAY.replace(hour=h, minute=m), c, c, c, c, 1.0, "AAA", f, 1) for h, m, c in ticks]
            for f, ticks in polls]


def staged_late_data(spark):
    folder = scratch(spark, "late")
    polls = late_polls()
    for i, rows in enumerate(polls):
        write_tick_file(folder, i, rows)
    return folder, spark.createDataFrame([r for p in polls for r in p], TICK_SCHEMA)


def keyed(df):
    return {(r["window_start"], r["ticker"]): r for r in df.collect()}


def streamed(polls, final):
    """What a stream with one poll per batch and ten minutes' allowance emits: final windows, or all that it revised."""
    windows, newest, delay = defaultdict(list), None, dt.timedelta(minutes=10)
    for rows in polls:
        for when, *_, close, _, ticker, _, status in rows:
            for back in range(5):
                start = when.replace(second=0, microsecond=0) - dt.timedelta(minutes=back)
                if newest is None or start + dt.timedelta(minutes=5) > newest - delay:
                    windows[start, ticker].append((close, status))
        newest = max([r[0] for r in rows] + [newest] * (newest is not None))
    out = {}
    for (start, ticker), found in windows.items():
        if not final or start + dt.timedelta(minutes=5) <= newest - delay:
            closes = [c for c, _ in found if c is not None and not math.isnan(c)]
            out[start, ticker] = {
                "avg_price": statistics.mean(closes) if closes else None,
                "volatility": statistics.stdev(closes) if len(closes) > 1 else None,
                "market_status": max(s for _, s in found)}
    return out


def same(a, b):
    assert set(a) == set(b)
    for k in a:
        for c in ("avg_price", "volatility", "market_status"):
            x, y = a[k][c], b[k][c]
            assert (x is None) == (y is None), (k, c)
            if x is not None:
                assert math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12), (k, c, x, y)


def test_oversized_status_is_malformed(spark):
    lines = ["2026-03-02 10:00:00,A,1.00,—,—,99999999999", "2026-03-02 10:00:00,A,1.00,—,—,1"]
    rows = spark.createDataFrame([(0, DAY, x) for x in lines], "batch_id long, received_at timestamp, line string")
    assert [r["line"] for r in malformed_metric_lines(rows).collect()] == lines[:1]
    assert decode_metric_lines(rows).count() == 1


@pytest.fixture
def many_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "64")
    yield
    assert spark.conf.get(name) == "64"
    spark.conf.set(name, before)


def state_partitions(work):
    return len([n for n in names_in(f"{work}/checkpoint/state/0") if n.isdigit()])
