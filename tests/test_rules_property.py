"""The rules, checked against a plain-Python statement of them on generated rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from lakehold.operators.quality import check
from lakehold.plans import taxi

T0 = dt.datetime(2023, 3, 12, 1, 0, 0)
# Offsets around the boundaries of the duration rules, in microseconds.
OFFSETS = st.one_of(
    st.none(),
    st.integers(min_value=-10**7, max_value=2 * 86_400 * 10**6),
    st.sampled_from([0, 1, 999_999, 86_400 * 10**6, 86_400 * 10**6 + 999_999,
                     86_401 * 10**6, -1]),
)
AMOUNTS = st.one_of(st.none(), st.floats(allow_infinity=False, width=64),
                    st.sampled_from([0.0, -0.0, 0.01, -0.01, float("nan")]))
PASSENGERS = st.one_of(st.none(), st.integers(min_value=-3, max_value=9))
ROWS = st.lists(st.tuples(AMOUNTS, PASSENGERS, OFFSETS, OFFSETS), min_size=1, max_size=60)


def _at(micros):
    return None if micros is None else T0 + dt.timedelta(microseconds=micros)


def _expected(amount, passengers, start, end):
    codes = []
    if amount is not None and not math.isnan(amount) and amount <= 0:
        codes.append("invalid_total_amount")
    if passengers is not None and passengers <= 0:
        codes.append("invalid_passenger_count")
    if start is None:
        codes.append("null_pickup_datetime")
    if end is None:
        codes.append("null_dropoff_datetime")
    if start is not None and end is not None:
        if end <= start:
            codes.append("invalid_trip_duration")
        whole = (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds()
        if whole > 86_400:
            codes.append("trip_duration_too_long")
    return codes


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_rules_agree_with_plain_python(spark, rows):
    data = [(i, a, p, _at(s), _at(e)) for i, (a, p, s, e) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "id int, total_amount double, passenger_count int, "
              "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {r.id: (r.dq_failures, r.dq_status) for r in check(df, taxi.TRIP_RULES).collect()}
    for i, a, p, s, e in data:
        codes = _expected(a, p, s, e)
        assert got[i] == (codes, "FAIL" if codes else "PASS")
