"""Open intervals and column profiles against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from lakehold.operators.intervals import open_by_hour, stock_needed
from lakehold.operators.profile import number_drift, profile_columns
from lakehold.plans import trip_analyses
from tests.helpers import TRIP_TABLES

HOUR = dt.timedelta(hours=1)


def _plain(intervals):
    """Peak and mean per hour, by looking at every start and every full hour."""
    rows = {}
    for a, b in intervals:
        hour = a.replace(minute=0, second=0, microsecond=0)
        while hour < b:
            peak, mean = rows.get(hour, (0, 0.0))
            rows[hour] = peak, mean + (min(b, hour + HOUR) - max(a, hour)) / HOUR
            hour += HOUR
    for hour, (_, mean) in rows.items():
        instants = [hour, *(a for a, _ in intervals if hour <= a < hour + HOUR)]
        rows[hour] = max(sum(a <= at < b for a, b in intervals) for at in instants), round(mean, 9)
    return rows


def test_open_intervals(spark):
    rng, start = random.Random(5), dt.datetime(1969, 12, 31, 20)
    times = [start + dt.timedelta(minutes=rng.randint(0, 600)) for _ in range(120)]
    intervals = [(t, t + dt.timedelta(minutes=rng.choice([1, 5, 60, 200]))) for t in times]
    intervals += [(b, b + HOUR) for _, b in intervals[:30]]  # start as others end
    intervals += intervals[:10] + [(start, start + dt.timedelta(microseconds=1))]
    odd = [(None, start), (start, None), (start, start), (start + HOUR, start)]
    df = spark.createDataFrame(intervals + odd, "a timestamp_ntz, b timestamp_ntz")
    got = {r.hour_start: (r.peak, round(r["mean"], 9)) for r in open_by_hour(df, "a", "b").collect()}
    assert got == _plain(intervals)
    assert open_by_hour(df.limit(0), "a", "b").isEmpty()


def test_profile_of_raw_trips(spark, sf001):
    got = {r.column_name: r for r in trip_analyses.raw_column_profile(spark, sf001).collect()}
    raw = trip_analyses.taxi.raw_trips(spark, sf001)
    values = {c: [r[c] for r in raw.collect()] for c in raw.columns}
    assert [r.column_name for r in sorted(got.values(), key=lambda r: r.position)] == raw.columns
    for name, column in values.items():
        known, row = [v for v in column if v is not None], got[name]
        assert row.nulls == len(column) - len(known)
        assert abs(row.distinct_values - len(set(known))) <= 0.05 * len(set(known))
        number, time = isinstance(known[0], (int, float)), isinstance(known[0], dt.datetime)
        assert (row.min_number, row.max_number) == ((min(known), max(known)) if number else (None, None))
        assert row.not_positive == (sum(v <= 0 for v in known) if number else None)
        assert (row.min_time, row.max_time) == ((min(known), max(known)) if time else (None, None))


def test_profile_of_columns_without_values(spark):
    df = spark.createDataFrame([(None, 0.0, "a"), (None, -0.0, "A"), (None, None, "a ")],
                               "n int, z double, `a.b` string")
    n, z, text = profile_columns(df).collect()
    assert tuple(n) == ("n", 1, 3, 0, None, None, 0, None, None)
    assert (z.nulls, z.distinct_values, z.not_positive) == (1, 1, 2)
    assert (text.column_name, text.distinct_values, text.not_positive) == ("a.b", 3, None)
    assert [r.nulls for r in profile_columns(df.limit(0)).collect()] == [0, 0, 0]


def test_profile_and_boroughs_scan_the_trips_once(spark, sf001):
    for report in (trip_analyses.raw_column_profile, trip_analyses.borough_monthly_report):
        plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        scans = plan.count("Relation [") - plan.count("Relation [zone_id")
        assert scans <= len(TRIP_TABLES)  # at most one for each file schema


def test_stock_needed(spark):
    rng, start = random.Random(8), dt.datetime(1969, 12, 30, 22)
    moves = [(rng.randint(1, 3), start + dt.timedelta(minutes=rng.randint(0, 3000) / 4), *rng.choice([(1, 0), (0, 1)]))
             for _ in range(600)]
    moves += [(9, start, 0, 1), (9, start, 1, 0), (9, start - HOUR, 1, 0)]
    want = {}
    for place, at, taken, brought in sorted(moves, key=lambda m: (m[1], m[2])):
        have = want.setdefault((place, at.date()), [0, 0, 0])
        have[0] += taken
        have[1] += brought
        have[2] = max(have[2], have[0] - have[1])
    odd = [(None, start, 1, 0), (4, None, 1, 0)]
    df = spark.createDataFrame(moves + odd, "place long, at timestamp_ntz, taken int, brought int")
    got = {(r.place, r.day): [r.taken, r.brought, r.needed] for r in stock_needed(df).collect()}
    assert got == want and want[9, start.date()] == [2, 1, 1]
    assert stock_needed(df.limit(0)).isEmpty()


def _apart(a, b):
    """Largest difference between the shares of values up to any number; NaN is above all."""
    def upto(values, x):
        return sum(v <= x for v in values) / len(values)

    return max((abs(upto(a, x) - upto(b, x)) for x in {*a, *b} if x == x), default=0.0)


def test_drift_between_deliveries(spark):
    rng, nan = random.Random(4), float("nan")
    values = {
        "a": [rng.gauss(0, 1) for _ in range(3000)], "b": [rng.gauss(0.5, 2) for _ in range(2000)] + [None] * 500,
        "c": [rng.choice([0.0, -0.0, 7.0]) for _ in range(900)], "d": [0.0] * 30 + [nan] * 10 + [float("inf")],
        "e": [nan, nan], "f": [None], "g": [], "h": [1.0, 2.0]}
    rows = [(name, v, "x") for name, column in values.items() for v in column]
    df = spark.createDataFrame(rows, "name string, n double, text string")
    names = spark.createDataFrame([(n,) for n in values], "name string")
    got = {r.name: r for r in number_drift(df, names, "name").collect()}
    assert sorted(got) == list("bcdefgh") and {r.column_name for r in got.values()} == {"n"}
    for before, name in zip("abcdefg", "bcdefgh", strict=True):
        old, new = ([v for v in values[k] if v is not None] for k in (before, name))
        if old and new:
            assert abs(got[name].drift - _apart(old, new)) < 0.01
        else:
            assert got[name].drift is None
    assert (got["b"].null_share, got["c"].previous_null_share) == (0.2, 0.2)
    assert (got["f"].null_share, got["g"].null_share, got["h"].previous_null_share) == (1.0, None, None)


def test_drift_of_monthly_files(spark, sf001):
    got = trip_analyses.delivery_drift_by_column(spark, sf001).collect()
    assert len(got) == len({(r.table_name, r.column_name) for r in got}) == 64
    values = {t: [r[0] for r in spark.read.parquet(f"{sf001}/{t}.parquet").select("trip_distance").collect()]
              for t in TRIP_TABLES[:2]}
    drift, = (r.drift for r in got if r.column_name == "trip_distance" and r.table_name == TRIP_TABLES[1])
    assert abs(drift - _apart(*([v for v in c if v is not None] for c in values.values()))) < 0.01
