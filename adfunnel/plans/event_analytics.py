"""Jobs over the raw tracking table and the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import event_reports as E
from adfunnel.operators import sketches as S
from adfunnel.operators import topic_reports as T
from adfunnel.plans import sql_parts as Q
from adfunnel.session import ensure_utc
from adfunnel.sources.tables import read_table, read_tracking, table_path
from adfunnel.sources.topic import read_topic


def _tracking(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_tracking(spark, folder)


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic(spark, table_path(folder, "topic_messages"))


def orphan_job_events(spark: SparkSession, folder: str) -> DataFrame:
    """Counted events whose job is missing from the job table."""
    return E.orphan_job_events(_tracking(spark, folder), read_table(spark, folder, "job"))


def event_dimension_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, events naming a campaign or ad group other than the job's own."""
    return E.event_dimension_mismatch(_tracking(spark, folder), read_table(spark, folder, "job"))


def job_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, first and last event time, event and click counts, active days."""
    return E.job_activity_span(_tracking(spark, folder))


def daily_active_jobs_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and date, distinct jobs clicked and clicks."""
    return E.daily_active_jobs_by_company(_tracking(spark, folder), read_table(spark, folder, "job"))


def event_type_mix_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher, counts of each counted event type and of everything else."""
    return E.event_type_mix_by_publisher(_tracking(spark, folder))


def tracking_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking rows failing each data check."""
    return E.tracking_validation_report(_tracking(spark, folder), read_table(spark, folder, "job"),
                                        read_table(spark, folder, "master_publisher"))


def approx_distinct_visitors_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and estimated distinct visitors per job."""
    return S.approx_distinct_visitors_per_job(_tracking(spark, folder))


def approx_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Events and estimated distinct visitors per date and publisher."""
    return S.approx_daily_unique_visitors(_tracking(spark, folder))


def approx_bid_quantiles_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile click bid per publisher."""
    return S.approx_bid_quantiles_by_publisher(_tracking(spark, folder))


def approx_heavy_hitter_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with at least one percent of all clicks."""
    return S.heavy_hitter_jobs(_tracking(spark, folder))


def topic_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, message count, offset and arrival ranges, gaps, null keys, empty values."""
    return T.topic_offset_summary(_topic(spark, folder))


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts and greatest lag per event date and lag band."""
    return T.arrival_lag_profile(_topic(spark, folder))


def republished_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent more than once with identical key and value."""
    return T.republished_message_report(_topic(spark, folder))


# ----------------------------------------------------------------- reference SQL (DuckDB)

_TIMED = f"""
timed AS (
    SELECT *, {Q.strict_time('ts')} AS event_time FROM tracking
    WHERE {Q.strict_time('ts')} IS NOT NULL AND job_id IS NOT NULL)"""

ORPHAN_JOB_EVENTS_SQL = f"""
WITH {_TIMED.strip()}
SELECT job_id, count(*) AS events, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM timed WHERE custom_track IN {Q.COUNTED_SQL} AND job_id NOT IN (SELECT id FROM job)
GROUP BY job_id"""

EVENT_DIMENSION_MISMATCH_SQL = f"""
WITH {_TIMED.strip()},
dim AS (SELECT id, {Q.int_text('campaign_id')} AS c, {Q.int_text('group_id')} AS g FROM job)
SELECT d.id AS job_id, count(*) AS events,
       count(*) FILTER (WHERE NOT coalesce(t.campaign_id = d.c, false)) AS campaign_mismatch,
       count(*) FILTER (WHERE NOT coalesce(t.group_id = d.g, false)) AS group_mismatch
FROM timed t JOIN dim d ON d.id = t.job_id GROUP BY d.id"""

JOB_ACTIVITY_SPAN_SQL = f"""
WITH {_TIMED.strip()}
SELECT job_id, count(*) AS events, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM timed GROUP BY job_id"""

DAILY_ACTIVE_JOBS_BY_COMPANY_SQL = f"""
WITH {_TIMED.strip()},
dim AS (SELECT id, {Q.int_text('company_id')} AS company FROM job)
SELECT coalesce(d.company, 0) AS company_id, CAST(t.event_time AS DATE) AS date,
       count(DISTINCT t.job_id) AS active_jobs, count(*) AS clicks
FROM timed t LEFT JOIN dim d ON d.id = t.job_id WHERE t.custom_track = 'click' GROUP BY 1, 2"""

EVENT_TYPE_MIX_BY_PUBLISHER_SQL = f"""
SELECT publisher_id, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       count(*) FILTER (WHERE custom_track IS NULL OR custom_track NOT IN {Q.COUNTED_SQL}) AS other,
       count(*) AS total
FROM tracking GROUP BY publisher_id"""

TRACKING_VALIDATION_SQL = f"""
WITH repeats AS (
    SELECT count(*) - 1 AS extra FROM tracking
    GROUP BY bid, bn, campaign_id, cd, custom_track, de, dl, dt, ed, ev, group_id, id, job_id, md, publisher_id,
             rl, sr, ts, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp)
SELECT 'job_null' AS "check", count(*) FILTER (WHERE job_id IS NULL) AS rows FROM tracking
UNION ALL SELECT 'job_unknown', count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job)) FROM tracking
UNION ALL SELECT 'publisher_unknown', count(*) FILTER (WHERE publisher_id IS NOT NULL
    AND publisher_id NOT IN (SELECT id FROM master_publisher)) FROM tracking
UNION ALL SELECT 'time_unparsed', count(*) FILTER (WHERE {Q.strict_time('ts')} IS NULL) FROM tracking
UNION ALL SELECT 'type_uncounted', count(*) FILTER (WHERE custom_track IS NULL OR custom_track NOT IN {Q.COUNTED_SQL}) FROM tracking
UNION ALL SELECT 'bid_null', count(*) FILTER (WHERE bid IS NULL) FROM tracking
UNION ALL SELECT 'payload_repeat', coalesce(sum(extra), 0) FROM repeats"""

TOPIC_OFFSET_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, timezone('UTC', min("timestamp")) AS first_arrival,
       timezone('UTC', max("timestamp")) AS last_arrival, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_values
FROM topic_messages GROUP BY topic, partition"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH {Q.DECODED_MESSAGES.strip()},
lagged AS (SELECT event_time, (epoch_us(arrival) - epoch_us(event_time)) / 1000000.0 AS lag
           FROM message_events WHERE event_time IS NOT NULL)
SELECT strftime(event_time, '%Y-%m-%d') AS dates,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag < 60 THEN 'under_1m' WHEN lag < 3600 THEN 'under_1h'
            WHEN lag < 86400 THEN 'under_1d' ELSE 'over_1d' END AS band,
       count(*) AS messages, max(lag) AS max_lag_s
FROM lagged GROUP BY 1, 2"""

REPUBLISHED_MESSAGES_SQL = """
WITH g AS (
    SELECT key, value, count(*) AS copies, timezone('UTC', max("timestamp")) AS last_timestamp,
           arg_min(partition, ("timestamp", partition, "offset")) AS partition,
           arg_min("offset", ("timestamp", partition, "offset")) AS first_offset
    FROM topic_messages GROUP BY key, value HAVING count(*) > 1)
SELECT partition, first_offset, copies, last_timestamp FROM g"""
