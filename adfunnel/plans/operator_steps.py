"""Single operators of the publish and load paths, each run over the folder's whole tables.

Each job exposes one step of the pipeline on its own, so a step can be
inspected or re-run in isolation: scans, field projections, message coding,
time parsing, the funnel before and after its batch stamp, company
enrichment, fact shaping, marks, guards and sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions import messages as MSG
from adfunnel.functions.times import DEFAULT_MARK, event_time, iso_time, time_literal
from adfunnel.operators import metrics as M
from adfunnel.operators.dimensions import enrich_company as add_company, job_dimension
from adfunnel.operators.events import (batch_events, decoded_messages, events_after_mark as after_mark,
                                       is_counted, tracking_events)
from adfunnel.operators.facts import FACT_SOURCE, fact_rows
from adfunnel.operators.incremental import high_water_mark, is_fresh, read_mark, source_latest_time
from adfunnel.plans import sql_parts as Q
from adfunnel.plans.publishing import event_messages
from adfunnel.schemas import STORED_FACT_SCHEMA
from adfunnel.session import checkpoint_root, ensure_utc, run_dir
from adfunnel.sources.fact_store import append_facts, read_facts, with_history
from adfunnel.sources.tables import read_table, read_tracking, table_path
from adfunnel.sources.topic import read_topic, write_topic


def _tracking(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_tracking(spark, folder)


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA)


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    return batch_events(tracking_events(_tracking(spark, folder)), DEFAULT_MARK)


def tracking_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole raw event table under its declared 29-column schema."""
    return _tracking(spark, folder)


def topic_read(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic from its earliest offset, in the log reader's layout."""
    ensure_utc(spark)
    return read_topic(spark, table_path(folder, "topic_messages"))


def job_dimension_read(spark: SparkSession, folder: str) -> DataFrame:
    """The job table as the load uses it: four integer columns."""
    return job_dimension(read_table(spark, folder, "job"))


def require_job_id(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking rows that name a job."""
    return _tracking(spark, folder).where(F.col("job_id").isNotNull()).select("create_time", "job_id")


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracking row's time read with the loader's strict patterns (null when it does not parse)."""
    return _tracking(spark, folder).select("create_time", "ts", event_time("ts").alias("event_time"))


def require_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking rows whose time parses strictly."""
    t = event_time("ts")
    return _tracking(spark, folder).where(t.isNotNull()).select("create_time", t.alias("event_time"))


def events_after_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking events later than the fact store's mark: what a load would take from them."""
    mark = read_mark(_facts(spark, folder))
    rows = _tracking(spark, folder).select("create_time", event_time("ts").alias("event_time"))
    return after_mark(rows, mark)


def normalize_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's integer bid and the double a message carries (missing as 0.0)."""
    return _tracking(spark, folder).select("create_time", "bid", MSG.normalize_bid("bid").alias("bid_value"))


def message_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's message key: the job id as decimal text."""
    return _tracking(spark, folder).select("create_time", "job_id", MSG.message_key("job_id").alias("key"))


def encode_event_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's message value, null fields left out."""
    return _tracking(spark, folder).select("create_time", MSG.encode_event_json().alias("value"))


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """The lineage labels a published row carries: ``source`` in its message, ``sources`` on its facts."""
    rows = _tracking(spark, folder).where(iso_time("ts") > time_literal(DEFAULT_MARK)).where(F.col("job_id").isNotNull())
    return rows.select("create_time", F.lit(MSG.MESSAGE_SOURCE).alias("source"), F.lit(FACT_SOURCE).alias("sources"))


def decode_event_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded into its eight typed fields."""
    ensure_utc(spark)
    topic = read_topic(spark, table_path(folder, "topic_messages"))
    return topic.select("partition", "offset", MSG.decode_event_json("value").alias("m")).select(
        "partition", "offset", "m.*")


def hourly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """All funnel measures per hourly key in one pass, for keys with a counted event."""
    funnel = M.hourly_funnel(_batch(spark, folder)).where(F.col("counted") > 0)
    return funnel.select(*M.KEYS, "clicks", "spend_hour",
                         F.when(F.col("clicks") > 0, F.col("spend_hour") / F.col("clicks")).otherwise(0.0).alias("bid_set"),
                         "conversions", "qualified", "unqualified")


def stamp_batch_time(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel's counted keys, each with the latest event time of the whole batch."""
    stamped = M.stamp_batch_time(M.hourly_funnel(_batch(spark, folder)))
    return stamped.select(*M.KEYS, "clicks", "conversions", "qualified", "unqualified", "updated_at")


def enrich_company(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel's counted keys with the owning company (0 for unknown jobs or companies)."""
    funnel = M.hourly_funnel(_batch(spark, folder)).where(F.col("counted") > 0).select(*M.KEYS, "clicks")
    return add_company(funnel, job_dimension(read_table(spark, folder, "job"))).select(*M.KEYS, "company_id", "clicks")


def fill_fact_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Merged per-type measures with company, every missing measure and id set to 0."""
    batch = _batch(spark, folder)
    frames = [M.hourly_clicks(batch)] + [M.hourly_type_count(batch, t, m) for t, m in M.TYPE_MEASURES.items()]
    merged = add_company(M.merge_metric_frames(frames), job_dimension(read_table(spark, folder, "job")))
    zeros = {c: 0 for c in ("clicks", "conversions", "qualified", "unqualified", "company_id")}
    return merged.fillna(zeros).fillna({"bid_set": 0.0, "spend_hour": 0.0}).select(
        *M.KEYS, "company_id", "clicks", "bid_set", "spend_hour", "conversions", "qualified", "unqualified")


def shape_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 fact columns for the whole tracking table, before any write."""
    dimension = job_dimension(read_table(spark, folder, "job"))
    return fact_rows(M.stamp_batch_time(M.hourly_funnel(_batch(spark, folder))), dimension)


def sink_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the fact store's greatest ``updated_at``, or the default mark when it is empty."""
    ensure_utc(spark)
    return high_water_mark(_facts(spark, folder))


def source_freshness_gate(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the raw table's latest readable time, the publish mark, and whether publishing would run."""
    tracking = _tracking(spark, folder)
    latest = source_latest_time(tracking)
    return latest.select("latest_time", time_literal(DEFAULT_MARK).alias("mark"),
                         F.coalesce(F.col("latest_time") > time_literal(DEFAULT_MARK), F.lit(False)).alias("fresh"))


def empty_batch_guard(spark: SparkSession, folder: str) -> DataFrame:
    """One row for the next load over the topic: batch events, counted events, and whether it would write."""
    ensure_utc(spark)
    mark = read_mark(_facts(spark, folder))
    batch = batch_events(decoded_messages(read_topic(spark, table_path(folder, "topic_messages"))), mark)
    return batch.agg(F.count(F.lit(1)).alias("batch_events"), F.count_if(is_counted()).alias("counted_events")) \
        .withColumn("writes", F.col("counted_events") > 0)


def published_count(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tracking table once and report the observed count next to the count read back."""
    tracking = _tracking(spark, folder)
    topic = run_dir(spark, "topic")
    sent = Observation("sent")
    messages = event_messages(tracking).observe(sent, F.count(F.lit(1)).alias("n"))
    fresh = is_fresh(tracking)
    if fresh:
        write_topic(messages, topic)
    observed = sent.get["n"] if fresh else 0
    stored = spark.read.parquet(topic).count() if fresh else 0
    return spark.createDataFrame([(observed, stored)], "sent bigint, stored bigint")


def topic_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append the tracking table's messages to a topic and read the topic's rows back."""
    topic = run_dir(spark, "topic")
    write_topic(event_messages(_tracking(spark, folder)), topic)
    return spark.read.parquet(topic).select(F.col("key").cast("string"), F.col("value").cast("string"), "topic")


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the tracking table's fact rows to a store over the folder's history; the store afterwards."""
    ensure_utc(spark)
    checkpoint_root(spark)
    store = run_dir(spark, "fact-store")
    append_facts(shape_fact_rows(spark, folder), store)
    return with_history(read_facts(spark, store), _facts(spark, folder))


# ----------------------------------------------------------------- reference SQL (DuckDB)

TRACKING_SCAN_SQL = "SELECT * FROM tracking"
JOB_DIMENSION_SQL = f"""
SELECT CAST(id AS INTEGER) AS job_id, {Q.int_text('company_id')} AS company_id, {Q.int_text('group_id')} AS group_id,
       {Q.int_text('campaign_id')} AS campaign_id FROM job"""
REQUIRED_JOB_SQL = "SELECT create_time, job_id FROM tracking WHERE job_id IS NOT NULL"
PARSED_EVENT_TIMES_SQL = f"SELECT create_time, ts, {Q.strict_time('ts')} AS event_time FROM tracking"
REQUIRED_TIMESTAMP_SQL = f"""
SELECT create_time, {Q.strict_time('ts')} AS event_time FROM tracking WHERE {Q.strict_time('ts')} IS NOT NULL"""
EVENTS_AFTER_MARK_SQL = f"""
WITH {Q.STORE_MARK.strip()}
SELECT create_time, {Q.strict_time('ts')} AS event_time FROM tracking
WHERE {Q.strict_time('ts')} > (SELECT mark FROM store_mark)"""
NORMALIZED_BIDS_SQL = "SELECT create_time, bid, coalesce(CAST(bid AS DOUBLE), 0.0) AS bid_value FROM tracking"
MESSAGE_KEYS_SQL = "SELECT create_time, job_id, CAST(job_id AS VARCHAR) AS key FROM tracking"
TAGGED_SOURCES_SQL = f"""
SELECT create_time, 'cassandra' AS source, 'Cassandra' AS sources FROM tracking
WHERE {Q.iso_time('ts')} > {Q.DEFAULT_MARK_SQL} AND job_id IS NOT NULL"""
DECODED_MESSAGES_SQL = f"""
WITH {Q.DECODED_MESSAGES.strip()}
SELECT partition, "offset", ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id,
       CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source
FROM messages"""
HIGH_WATER_MARK_SQL = "SELECT coalesce(max(timezone('UTC', updated_at)), TIMESTAMP '1998-01-01 00:00:00') AS mark FROM hourly_facts"
FRESHNESS_GATE_SQL = f"""
SELECT max({Q.iso_time('ts')}) AS latest_time, {Q.DEFAULT_MARK_SQL} AS mark,
       coalesce(max({Q.iso_time('ts')}) > {Q.DEFAULT_MARK_SQL}, false) AS fresh FROM tracking"""
EMPTY_BATCH_GUARD_SQL = f"""
WITH {Q.STORE_MARK.strip()}, {Q.DECODED_MESSAGES.strip()},
batch AS (SELECT * FROM message_events
          WHERE event_time IS NOT NULL AND event_time > (SELECT mark FROM store_mark) AND job_id IS NOT NULL)
SELECT count(*) AS batch_events, count(*) FILTER (WHERE custom_track IN {Q.COUNTED_SQL}) AS counted_events,
       count(*) FILTER (WHERE custom_track IN {Q.COUNTED_SQL}) > 0 AS writes FROM batch"""

_FUNNEL = f"""
keyed AS (
    SELECT job_id, CAST(event_time AS DATE) AS date, CAST(hour(event_time) AS INTEGER) AS hour,
           coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id, custom_track, coalesce(CAST(bid AS DOUBLE), 0) AS bid, event_time
    FROM (SELECT *, {Q.strict_time('ts')} AS event_time FROM tracking) t
    WHERE event_time > {Q.DEFAULT_MARK_SQL} AND job_id IS NOT NULL),
funnel AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id,
           count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           CAST(coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend_hour,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified
    FROM keyed WHERE custom_track IN {Q.COUNTED_SQL}
    GROUP BY job_id, date, hour, publisher_id, campaign_id, group_id)"""

HOURLY_FUNNEL_SQL = f"""
WITH {_FUNNEL.strip()}
SELECT job_id, date, hour, publisher_id, campaign_id, group_id, clicks, spend_hour,
       CASE WHEN clicks > 0 THEN spend_hour / clicks ELSE 0.0 END AS bid_set, conversions, qualified, unqualified
FROM funnel"""

STAMPED_FUNNEL_SQL = f"""
WITH {_FUNNEL.strip()}
SELECT job_id, date, hour, publisher_id, campaign_id, group_id, clicks, conversions, qualified, unqualified,
       (SELECT max(event_time) FROM keyed) AS updated_at
FROM funnel"""

ENRICHED_COMPANY_SQL = f"""
WITH {_FUNNEL.strip()}, {Q.JOB_COMPANY.strip()}
SELECT f.job_id, date, hour, publisher_id, campaign_id, group_id, coalesce(jc.company_id, 0) AS company_id, clicks
FROM funnel f LEFT JOIN job_company jc ON jc.job_id = f.job_id"""

FILLED_FACT_DEFAULTS_SQL = f"""
WITH {_FUNNEL.strip()}, {Q.JOB_COMPANY.strip()}
SELECT f.job_id, date, hour, publisher_id, campaign_id, group_id, coalesce(jc.company_id, 0) AS company_id, clicks,
       CASE WHEN clicks > 0 THEN spend_hour / clicks ELSE 0.0 END AS bid_set, spend_hour, conversions, qualified,
       unqualified
FROM funnel f LEFT JOIN job_company jc ON jc.job_id = f.job_id"""
