"""Approximate answers against exact ones, within each report's allowed error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import sketches as S
from adfunnel.operators.event_reports import timed_events
from adfunnel.functions.times import event_time
from adfunnel.sources.tables import read_tracking


@pytest.fixture(params=["sf0.01", "odd"])
def tracking(spark, root, request):
    return read_tracking(spark, os.path.join(root, request.param))


def test_distinct_visitors_per_job_within_5_percent(tracking):
    approx = S.approx_distinct_visitors_per_job(tracking)
    exact = (timed_events(tracking, "job_id", "custom_track", "uid").where(F.col("custom_track") == "click")
             .groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("uid").alias("exact")))
    rows = approx.join(exact, "job_id", "full").collect()
    assert all(r.clicks == r.n for r in rows)
    assert all(abs(r.visitors - r.exact) <= 0.05 * r.exact for r in rows)


def test_daily_visitors_within_3_percent(tracking):
    approx = S.approx_daily_unique_visitors(tracking)
    ev = tracking.select(event_time("ts").alias("t"), "publisher_id", "uid").where(F.col("t").isNotNull())
    exact = ev.groupBy(F.to_date("t").alias("date"), "publisher_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("uid").alias("exact"))
    rows = approx.join(exact, [approx.date == exact.date, approx.publisher_id.eqNullSafe(exact.publisher_id)],
                       "full").collect()
    assert all(r.events == r.n for r in rows)
    assert all(abs(r.visitors - r.exact) <= 0.03 * r.exact for r in rows)


def test_bid_quantiles_rank_bounds(tracking):
    q = {r.publisher_id: r for r in S.approx_bid_quantiles_by_publisher(tracking).collect()}
    bids = (S.clicks(tracking, "publisher_id", "bid")
            .select(F.coalesce("publisher_id", F.lit(0)).alias("p"), F.coalesce(F.col("bid").cast("double"), F.lit(0.0)).alias("b"))
            .groupBy("p").agg(F.collect_list("b").alias("bids")).collect())
    for row in bids:
        got = q[row.p]
        n = len(row.bids)
        assert got.n == n
        for target, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            assert sum(b <= v for b in row.bids) >= (target - 0.01) * n
            assert sum(b >= v for b in row.bids) >= (1 - target - 0.01) * n


def test_heavy_hitters(tracking):
    reported = {r.job_id: r for r in S.heavy_hitter_jobs(tracking).collect()}
    counts = {r.job_id: r.c for r in S.clicks(tracking).groupBy("job_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    for job, c in counts.items():
        if c >= 0.01 * total:
            assert job in reported
        if c < 0.009 * total:
            assert job not in reported
    for job, r in reported.items():
        assert abs(r.est_clicks - counts[job]) <= 0.001 * total
        assert r.share == pytest.approx(r.est_clicks / total)
