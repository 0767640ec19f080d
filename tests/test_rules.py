"""The six trip rules on hand-made rows, with exact reason lists in rule order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakehold.functions import rules
from lakehold.operators.quality import check, failing, passing, violation_counts
from lakehold.plans import taxi

T0 = dt.datetime(2023, 5, 1)

# (row id, amount, passengers, pickup offset s, drop-off offset s, expected reasons)
CASES = [
    (1, 10.0, 1, 0, 900, []),
    (2, -5.0, 1, 0, 900, ["invalid_total_amount"]),
    (3, 10.0, 0, 0, 900, ["invalid_passenger_count"]),
    (4, 10.0, 1, None, 900, ["null_pickup_datetime"]),
    (5, 10.0, 1, 0, None, ["null_dropoff_datetime"]),
    (6, 10.0, 1, 0, -300, ["invalid_trip_duration"]),
    (7, 10.0, 1, 0, 172800, ["trip_duration_too_long"]),
    (8, None, None, 0, 900, []),
    (9, float("nan"), 1, 0, 900, []),
    (10, 0.0, 1, 0, 900, ["invalid_total_amount"]),
    (11, 10.0, 1, 0, 0, ["invalid_trip_duration"]),
    (12, 10.0, 1, 0, 0.5, []),
    (13, 10.0, 1, 0, 86400, []),
    (14, 10.0, 1, 0, 86400.9, []),
    (15, 10.0, 1, 0.9, 86401, ["trip_duration_too_long"]),
    (16, 10.0, 1, None, None, ["null_pickup_datetime", "null_dropoff_datetime"]),
    (17, -1.0, -1, 0, -1,
     ["invalid_total_amount", "invalid_passenger_count", "invalid_trip_duration"]),
]


def _at(offset):
    return None if offset is None else T0 + dt.timedelta(seconds=offset)


@pytest.fixture(params=["timestamp_ntz", "timestamp"])
def trips(spark, request):
    rows = [(i, a, p, _at(s), _at(e)) for i, a, p, s, e, _ in CASES]
    df = spark.createDataFrame(
        rows, "id int, total_amount double, passenger_count int, "
              "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    return df.withColumns({c: F.col(c).cast(request.param)
                           for c in ("pickup_datetime", "dropoff_datetime")})


def test_reasons_in_rule_order(trips):
    got = {r.id: (r.dq_failures, r.dq_status)
           for r in check(trips, taxi.TRIP_RULES).collect()}
    for i, *_, expected in CASES:
        assert got[i] == (expected, "PASS" if not expected else "FAIL"), i


def test_split_is_exhaustive_and_null_safe(trips):
    passed = {r.id for r in passing(trips, taxi.TRIP_RULES).collect()}
    failed = {r.id: r.dq_failures for r in failing(trips, taxi.TRIP_RULES).collect()}
    assert passed.isdisjoint(failed)
    assert passed | set(failed) == {c[0] for c in CASES}
    assert passed == {c[0] for c in CASES if not c[-1]}
    for i, *_, expected in CASES:
        if expected:
            assert failed[i] == ",".join(expected)


def test_violation_counts_have_every_rule(trips):
    got = {r.reason: (r.rule_order, r.violations)
           for r in violation_counts(trips, taxi.TRIP_RULES).collect()}
    for order, rule in enumerate(taxi.TRIP_RULES, start=1):
        expected = sum(rule.code in c[-1] for c in CASES)
        assert got[rule.code] == (order, expected)


def test_custom_rule_set(spark):
    df = spark.createDataFrame([(1, None), (2, 3)], "id int, n int")
    strict = [rules.not_null("missing_n", "n"), rules.positive("bad_n", "n")]
    got = {r.id: r.dq_failures for r in check(df, strict).collect()}
    assert got == {1: ["missing_n"], 2: []}


def test_conform_truncates_and_tolerates(spark):
    from lakehold.operators.conform import ColumnSpec, conform_columns

    df = spark.createDataFrame([(1.9, 3), (-1.9, 4), (float("nan"), 5), (None, 6)],
                               "p double, v bigint")
    out = conform_columns(df, [ColumnSpec("n", "p", "int"), ColumnSpec("vendor", "v", "int")])
    assert [tuple(r) for r in out.collect()] == [(1, 3), (-1, 4), (None, 5), (None, 6)]
