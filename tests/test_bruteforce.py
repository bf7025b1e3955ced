"""Jobs without SQL of their own, checked against brute-force Python over the same tables."""

import bisect
import csv
import datetime as dt
import io
import math
import re

import duckdb
import pytest

from tickscope.plans import ingest_jobs as I
from tickscope.plans import report_jobs as R
from tests.frames import data_dir

SCALES = ["sf0.001", "odd"]


def table(base, name):
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    return con.execute(f"SELECT * FROM read_parquet('{base}/{name}.parquet')").fetchdf()


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    ticks = table(base, "tick_log")
    ticks = ticks[ticks["datetime"].notna() & ticks["close"].notna()]
    ticks = ticks.assign(date=ticks["datetime"].dt.tz_convert("UTC").dt.date)
    groups = {k: sorted(g["close"].tolist()) for k, g in ticks.groupby(["ticker", "date"])}
    got = {(r["ticker"], r["date"]): r for r in R.approx_close_quantiles_job(spark, base).collect()}
    assert set(got) == set(groups)
    for key, closes in groups.items():
        n = len(closes)
        row = got[key]
        assert row["n_closes"] == n
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            lo = bisect.bisect_left(closes, v) + 1
            hi = bisect.bisect_right(closes, v)
            assert lo <= hi, (key, v)
            best = min(abs(r - q * n) for r in range(lo, hi + 1))
            assert best <= 0.01 * n + 1, (key, q, v, lo, hi, n)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimates_within_tolerance(spark, scale):
    base = data_dir(scale)
    ticks = table(base, "tick_log")
    ticks = ticks.assign(d=ticks["fetch_time"].dt.tz_convert("UTC").dt.date)
    got = {r["fetch_date"]: r for r in R.approx_distinct_tickers_job(spark, base).collect()}
    for d, g in ticks.groupby("d"):
        exact = g["ticker"].nunique()
        exact_open = g.loc[g["market_status"] == 1, "ticker"].nunique()
        row = got[d]
        assert row["n_rows"] == len(g)
        for est, ex in ((row["n_tickers"], exact), (row["n_open_tickers"], exact_open)):
            assert abs(est - ex) <= max(0.05 * ex, 2)


TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def parse_time(text):
    m = TIME.match(text)
    if not m:
        return None
    zone = m.group(3) or "+00:00"
    zone = "+00:00" if zone == "Z" else zone
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{zone}")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def reason_of(line):
    fields = next(csv.reader(io.StringIO(line)))
    if len(fields) != 9:
        return None, "field_count"
    dtm, ft = parse_time(fields[0]), parse_time(fields[7])
    if fields[0] == "" or dtm is None or ft is None:
        return None, "bad_timestamp"
    if any(f != "" and not DEC.match(f) for f in fields[1:6]):
        return None, "bad_number"
    if fields[8] not in ("0", "1"):
        return None, "bad_status"
    return (dtm, *[float(f) if f else None for f in fields[1:6]], fields[6], ft, int(fields[8])), None


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_against_python_csv(spark, scale):
    base = data_dir(scale)
    lines = table(base, "tick_csv_lines")
    header = "datetime,open,high,low,close,volume,ticker,fetch_time,market_status"
    good, bad = {}, {}
    for fp, no, line in lines[["file_path", "line_no", "line"]].itertuples(index=False):
        if line == "" or line == header:
            continue
        row, why = reason_of(line)
        if why:
            bad[(fp, no)] = why
        else:
            good[(fp, no)] = row
    got = {(r["file_path"], r["line_no"]): tuple(r[:9]) for r in I.ingest_tick_files_job(spark, base).collect()}
    rej = {(r["file_path"], r["line_no"]): r["reason"] for r in I.quarantine_bad_ticks_job(spark, base).collect()}
    assert rej == bad
    assert set(got) == set(good)
    for k, row in good.items():
        assert got[k] == row, k
