"""Approximate distinct counts, quantiles and heavy hitters over clicks.

All are single keyed aggregates with mergeable partial states (HyperLogLog
sketches, Greenwald-Khanna summaries, counts), so a hot key is combined
map-side and never ships its raw rows through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.event_reports import timed_events
from adfunnel.functions.times import event_time

# log2 of the HLL sketch size.  Small groups are counted in the sketch's
# list and set modes, which are close to exact; large groups get a relative
# standard error of about 1.04 / sqrt(2**k): 0.8% at 14, 0.4% at 16, so a
# 5% (per job) or 3% (per day and publisher) bound is six sigma or more.
VISITOR_LG_K = 14
DAILY_VISITOR_LG_K = 16
# Rank accuracy of the quantile summaries: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def clicks(tracking: DataFrame, *cols: str) -> DataFrame:
    """Click rows with a strict event time and a job id; repeats count."""
    return timed_events(tracking, "job_id", "custom_track", *cols).where(F.col("custom_track") == "click")


def distinct_estimate(col: str, lg_k: int):
    """Estimated distinct non-null values of ``col`` in a group.  The sketch skips empty text, hence the prefix."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), F.col(col)), lg_k)).cast("double")


def approx_distinct_visitors_per_job(tracking: DataFrame, lg_k: int = VISITOR_LG_K) -> DataFrame:
    """Exact clicks and estimated distinct visitors (non-null uid) per job."""
    return clicks(tracking, "uid").groupBy("job_id").agg(
        F.count(F.lit(1)).alias("clicks"), distinct_estimate("uid", lg_k).alias("visitors"))


def approx_daily_unique_visitors(tracking: DataFrame, lg_k: int = DAILY_VISITOR_LG_K) -> DataFrame:
    """Exact events and estimated distinct visitors per UTC date and publisher, any event type."""
    ev = tracking.select(event_time("ts").alias("t"), "publisher_id", "uid").where(F.col("t").isNotNull())
    return ev.groupBy(F.to_date("t").alias("date"), "publisher_id").agg(
        F.count(F.lit(1)).alias("events"), distinct_estimate("uid", lg_k).alias("visitors"))


def approx_bid_quantiles_by_publisher(tracking: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile click bid per publisher (null publisher as 0, null bid as 0)."""
    ev = clicks(tracking, "publisher_id", "bid").select(
        F.coalesce("publisher_id", F.lit(0)).alias("publisher_id"),
        F.coalesce(F.col("bid").cast("double"), F.lit(0.0)).alias("bid"))
    q = F.percentile_approx("bid", [0.5, 0.9, 0.99], accuracy)
    return ev.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        F.col("publisher_id").cast("int"), "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def heavy_hitter_jobs(tracking: DataFrame, share: float = 0.01) -> DataFrame:
    """Jobs with at least ``share`` of all clicks, with their click counts and share.

    Per-job counts are exact (a partial-aggregated count per job); the total
    is a scalar subquery over those counts.
    """
    per_job = clicks(tracking).groupBy("job_id").agg(F.count(F.lit(1)).alias("c"))
    total = per_job.agg(F.sum("c")).scalar()
    out = per_job.withColumn("total", total).where(F.col("c") >= F.lit(share) * F.col("total"))
    return out.select(F.col("job_id").cast("int"), F.col("c").cast("double").alias("est_clicks"),
                      (F.col("c") / F.col("total")).alias("share"))
