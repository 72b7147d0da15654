"""Reports over the raw tracking table.

Events are aggregated to job-level keys before any join with a dimension, so
a hot job (one key may carry a third of all rows) is pre-aggregated map-side
and reaches the join as one row per job, never as its raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.times import event_time
from adfunnel.functions.values import int_text
from adfunnel.operators.dimensions import BROADCAST_MAX_ROWS, broadcast_if_small
from adfunnel.operators.events import is_counted
from adfunnel.operators.repeats import rows_with_repeated_hash
from adfunnel.schemas import TRACKING_COLUMNS


def timed_events(tracking: DataFrame, *cols) -> DataFrame:
    """Tracking rows with a strict event time and a job id; repeats all count."""
    return (tracking.select(event_time("ts").alias("event_time"), *cols)
            .where(F.col("event_time").isNotNull() & F.col("job_id").isNotNull()))


def orphan_job_events(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Counted events whose job id is not in the job table (their facts would carry company 0)."""
    ev = timed_events(tracking, "job_id", "custom_track").where(is_counted())
    per_job = ev.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("custom_track") == "click").alias("clicks"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    jobs = broadcast_if_small(job.select(F.col("id").alias("job_key")))
    orphans = per_job.join(jobs, per_job.job_id.cast("bigint") == jobs.job_key, "left_anti")
    return orphans.select(F.col("job_id").cast("int"), "events", "clicks", "first_time", "last_time")


def _differs(a: str, b: str):
    """True unless both sides are non-null and equal."""
    return ~F.coalesce(F.col(a) == F.col(b), F.lit(False))


def event_dimension_mismatch(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Per known job with events: how many name a campaign or ad group other than the job's own."""
    ev = timed_events(tracking, "job_id", "campaign_id", "group_id")
    per_combo = ev.groupBy("job_id", "campaign_id", "group_id").agg(F.count(F.lit(1)).alias("n"))
    dim = broadcast_if_small(job.select(F.col("id").alias("job_key"), int_text("campaign_id").alias("job_campaign"),
                                        int_text("group_id").alias("job_group")))
    joined = per_combo.join(dim, per_combo.job_id.cast("bigint") == dim.job_key, "inner")
    return joined.groupBy("job_key").agg(
        F.sum("n").alias("events"),
        F.sum(F.when(_differs("campaign_id", "job_campaign"), F.col("n")).otherwise(0)).alias("campaign_mismatch"),
        F.sum(F.when(_differs("group_id", "job_group"), F.col("n")).otherwise(0)).alias("group_mismatch"),
    ).select(F.col("job_key").alias("job_id"), "events", "campaign_mismatch", "group_mismatch")


def job_activity_span(tracking: DataFrame) -> DataFrame:
    """Per job: events, clicks, first and last event time and distinct active days."""
    per_day = (timed_events(tracking, "job_id", "custom_track")
               .groupBy("job_id", F.to_date("event_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("custom_track") == "click").alias("clicks"),
                    F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")))
    return per_day.groupBy("job_id").agg(
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"), F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"), F.count(F.lit(1)).alias("active_days"))


def daily_active_jobs_by_company(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Per company and date, distinct jobs clicked and clicks; unknown jobs belong to company 0."""
    per_job_day = (timed_events(tracking, "job_id", "custom_track").where(F.col("custom_track") == "click")
                   .groupBy("job_id", F.to_date("event_time").alias("date")).agg(F.count(F.lit(1)).alias("clicks")))
    dim = broadcast_if_small(job.select(F.col("id").alias("job_key"), int_text("company_id").alias("company")))
    joined = per_job_day.join(dim, per_job_day.job_id.cast("bigint") == dim.job_key, "left")
    return (joined.groupBy(F.coalesce("company", F.lit(0)).alias("company_id"), "date")
            .agg(F.count(F.lit(1)).alias("active_jobs"), F.sum("clicks").alias("clicks"))
            .select(F.col("company_id").cast("int"), "date", "active_jobs", "clicks"))


def event_type_mix_by_publisher(tracking: DataFrame) -> DataFrame:
    """Per publisher (null its own row): counts of each counted type, of everything else, and in total."""
    ct = F.col("custom_track")
    return tracking.groupBy("publisher_id").agg(
        F.count_if(ct == "click").alias("clicks"), F.count_if(ct == "conversion").alias("conversions"),
        F.count_if(ct == "qualified").alias("qualified"), F.count_if(ct == "unqualified").alias("unqualified"),
        F.count_if(~F.coalesce(is_counted(ct), F.lit(False))).alias("other"), F.count(F.lit(1)).alias("total"))


def checks_per_key_pair(tracking: DataFrame) -> DataFrame:
    """Rows, and rows failing each row-local check, per job and publisher."""
    return tracking.groupBy("job_id", "publisher_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(event_time("ts").isNull()).alias("time_unparsed"),
        F.count_if(~F.coalesce(is_counted(), F.lit(False))).alias("type_uncounted"),
        F.count_if(F.col("bid").isNull()).alias("bid_null"))


def failed_checks(pairs: DataFrame, job: DataFrame, master_publisher: DataFrame) -> DataFrame:
    """``check, rows`` for the six row-level checks, from the counts per job and publisher.

    The pair table, bounded by jobs times publishers, is joined to the two id
    lists for the unknown-key checks.
    """
    jobs = broadcast_if_small(job.select(F.col("id").alias("known_job")))
    pubs = broadcast_if_small(master_publisher.select(F.col("id").alias("known_pub")))
    flagged = (pairs.join(jobs, pairs.job_id.cast("bigint") == jobs.known_job, "left")
               .join(pubs, pairs.publisher_id.cast("bigint") == pubs.known_pub, "left"))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))

    counts = flagged.agg(
        rows_where(F.col("job_id").isNull()).alias("job_null"),
        rows_where(F.col("job_id").isNotNull() & F.col("known_job").isNull()).alias("job_unknown"),
        rows_where(F.col("publisher_id").isNotNull() & F.col("known_pub").isNull()).alias("publisher_unknown"),
        F.coalesce(F.sum("time_unparsed"), F.lit(0)).alias("time_unparsed"),
        F.coalesce(F.sum("type_uncounted"), F.lit(0)).alias("type_uncounted"),
        F.coalesce(F.sum("bid_null"), F.lit(0)).alias("bid_null"))
    return counts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows"))
                                             for c in counts.columns])).alias("r")).select("r.check", "r.rows")


def payload_repeats(tracking: DataFrame, max_candidates: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows beyond the first among rows equal in every column but ``create_time``; exact.

    Rows whose payload hash is unique are skipped when that pays off (see
    :mod:`adfunnel.operators.repeats`); the rest are grouped on all 28
    payload columns.
    """
    payload = [n for n, _ in TRACKING_COLUMNS if n != "create_time"]
    rows = rows_with_repeated_hash(tracking, F.xxhash64(*payload), max_candidates)
    groups = rows.groupBy(*payload).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows"))


def tracking_validation_report(tracking: DataFrame, job: DataFrame, master_publisher: DataFrame,
                               with_repeats: bool = True) -> DataFrame:
    """One row per data check with the number of tracking rows failing it (a row may fail several).

    Two passes over the raw table: one for the six row-level checks, one
    grouping whole payloads for the repeat check.
    """
    out = failed_checks(checks_per_key_pair(tracking), job, master_publisher)
    if with_repeats:
        out = out.unionByName(payload_repeats(tracking).select(F.lit("payload_repeat").alias("check"), "rows"))
    return out.select("check", F.col("rows").cast("bigint"))
