"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from lakehold.plans import taxi, trip_reports


def _rank_ok(values, q, got, slack):
    values = np.sort(np.asarray(values))
    n = len(values)
    target = math.ceil(q * n)
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    return lo <= target + slack and hi >= target - slack


def test_percentiles_within_rank_error(spark, sf01):
    silver = trip_reports._silver(spark, sf01)
    exact = {}
    for r in silver.where(F.col("total_amount").isNotNull()).select(
            "pickup_year", "pickup_month", "total_amount").collect():
        exact.setdefault((r.pickup_year, r.pickup_month), []).append(r.total_amount)
    for r in trip_reports.approx_amount_percentiles_by_month(spark, sf01).collect():
        values = exact[(r.pickup_year, r.pickup_month)]
        assert r.amounts == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got, 0.01 * len(values))


def test_distinct_pairs_within_five_percent(spark, sf01):
    raw = taxi.passing_raw(taxi.raw_trips(spark, sf01))
    exact = {(r.y, r.m): r.n for r in raw.groupBy(
        F.year("tpep_pickup_datetime").alias("y"), F.month("tpep_pickup_datetime").alias("m"))
        .agg(F.count_distinct(F.struct("pulocationid", "dolocationid")).alias("n")).collect()}
    for r in trip_reports.approx_distinct_zone_pairs_by_month(spark, sf01).collect():
        e = exact[(r.pickup_year, r.pickup_month)]
        assert abs(r.zone_pairs - e) <= 0.05 * e


def test_top_zones_threshold(spark, sf01):
    raw = taxi.passing_raw(taxi.raw_trips(spark, sf01))
    counts = {r.pulocationid: r["count"] for r in raw.groupBy("pulocationid").count().collect()}
    n = sum(counts.values())
    got = {r.pulocationid: r for r in trip_reports.approx_top_pickup_zones(spark, sf01).collect()}
    assert 161 in got
    for z, c in counts.items():
        if c >= 0.01 * n:
            assert z in got
        if c < 0.009 * n:
            assert z not in got
    for z, r in got.items():
        assert abs(r.trips - counts[z]) <= 0.001 * n
        assert r.share == r.trips / n


def test_duration_median_by_hour(spark, sf01):
    med = trip_reports.approx_duration_median_by_hour(spark, sf01).collect()
    assert sorted(r.pickup_hour for r in med) == list(range(24))


def test_sampled_mean(spark, sf01):
    silver = trip_reports._silver(spark, sf01)
    sizes = {(r.pickup_year, r.pickup_month): (r.n, r.big)
             for r in silver.groupBy("pickup_year", "pickup_month").agg(
                 F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("total_amount") > trip_reports.SAMPLE_CERTAIN_ABOVE)
                 .alias("big")).collect()}
    exact = {(r.pickup_year, r.pickup_month): r.m for r in silver.groupBy(
        "pickup_year", "pickup_month").agg(F.avg("total_amount").alias("m")).collect()}
    for r in trip_reports.sampled_monthly_avg_amount(spark, sf01).collect():
        n, big = sizes[(r.pickup_year, r.pickup_month)]
        # Rows above the cap are always in; the rest are a 10% Bernoulli sample.
        assert r.sample_rows >= big
        rest = n - big
        assert abs(r.sample_rows - big - 0.1 * rest) <= 6 * (0.09 * rest) ** 0.5 + 1
        if r.sample_rows >= 500:
            # Outliers included, the estimate stays within a few standard errors of the truth.
            assert abs(r.estimated_average_total_amount - exact[(r.pickup_year, r.pickup_month)]) \
                < 6 * r.standard_error + 0.01


def test_zone_pair_stats_against_exact(spark, sf001):
    raw = taxi.passing_raw(taxi.raw_trips(spark, sf001)).where(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
    exact = raw.groupBy("pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("n"), F.round(F.avg("total_amount"), 2).alias("m"),
        F.collect_list("trip_distance").alias("d"))
    want = {(r.pulocationid, r.dolocationid): r for r in exact.collect()}
    got = trip_reports.zone_pair_trip_stats(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.pulocationid, r.dolocationid)]
        assert r.trips == w.n and r.average_total_amount == w.m
        assert _rank_ok(w.d, 0.5, r.median_distance, 0.01 * w.n)


def test_duration_medians_against_exact_ranks(spark, sf01):
    from lakehold.functions.periods import duration_seconds

    may = trip_reports.trips_in_period(spark, sf01).select(
        F.hour("pickup_datetime").alias("h"),
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("d")).collect()
    by_hour = {}
    for r in may:
        by_hour.setdefault(r.h, []).append(r.d)
    for r in trip_reports.approx_duration_median_by_hour(spark, sf01).collect():
        values = by_hour[r.pickup_hour]
        assert r.trips == len(values)
        assert _rank_ok(values, 0.5, r.median_duration_s, 0.01 * len(values))
