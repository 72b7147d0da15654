"""Publishing raw tracker rows to the event topic, and the whole raw-to-facts run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.messages import encode_event_json, message_key
from adfunnel.functions.times import DEFAULT_MARK, iso_time, time_literal
from adfunnel.operators.dimensions import job_dimension
from adfunnel.operators.events import tracking_events
from adfunnel.operators.incremental import is_fresh, source_latest_time as latest_time
from adfunnel.plans.loading import facts_from_events
from adfunnel.session import checkpoint_root, ensure_utc, run_dir
from adfunnel.sources.fact_store import append_facts, read_facts
from adfunnel.sources.tables import read_table, read_tracking
from adfunnel.sources.topic import read_written_topic, write_topic
from adfunnel.plans import sql_parts as Q

log = logging.getLogger(__name__)


def event_messages(tracking: DataFrame, mark=DEFAULT_MARK, keep_nulls: bool = False) -> DataFrame:
    """Keyed JSON messages for rows with a job and an ISO time after the mark; repeats included."""
    t = iso_time("ts")
    rows = tracking.where((t > time_literal(mark)) & F.col("job_id").isNotNull())
    return rows.select(message_key("job_id").alias("key"), encode_event_json(keep_nulls=keep_nulls).alias("value"))


def publish_to_topic(tracking: DataFrame, topic_path: str | None, mark=DEFAULT_MARK, keep_nulls: bool = False,
                     fmt: str = "parquet", **topic_options: str) -> int:
    """Freshness check, an emptiness check that stops at the first message, then one append.

    Returns the number of messages sent, observed during the write; 0 when
    nothing qualified and nothing was written.
    """
    if not is_fresh(tracking, mark):
        log.info("no tracking time after %s: nothing published", mark)
        return 0
    messages = event_messages(tracking, mark, keep_nulls)
    if messages.isEmpty():
        log.info("no tracking row with a job after %s: nothing published", mark)
        return 0
    sent = Observation("published")
    write_topic(messages.observe(sent, F.count(F.lit(1)).alias("n")), topic_path, fmt, **topic_options)
    n = sent.get["n"]
    log.info("published %d messages", n)
    return n


def _publish(spark: SparkSession, folder: str, keep_nulls: bool) -> DataFrame:
    ensure_utc(spark)
    topic = run_dir(spark, "topic")
    n = publish_to_topic(read_tracking(spark, folder), topic, keep_nulls=keep_nulls)
    if n == 0:
        return spark.createDataFrame([], "key string, value string")
    return read_written_topic(spark, topic)


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the folder's tracking rows after the default mark; returns the messages as written."""
    return _publish(spark, folder, keep_nulls=False)


def publish_events_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`publish_events`, with null fields spelled out as JSON null."""
    return _publish(spark, folder, keep_nulls=True)


def source_latest_time(spark: SparkSession, folder: str) -> DataFrame:
    """The latest readable ISO time of the raw table, one row."""
    ensure_utc(spark)
    return latest_time(read_tracking(spark, folder))


def tracking_facts(tracking: DataFrame, dimension: DataFrame, mark=DEFAULT_MARK, materialize: bool = False) -> DataFrame:
    """Publish followed by load, without the topic in between.

    A message carries exactly the tracker's fields and a strict loader time is
    also a valid ISO time with the same value, so the composition is the load
    applied to the raw rows directly; the JSON round trip is skipped.
    """
    return facts_from_events(tracking_events(tracking), dimension, mark, materialize)


def tracking_to_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole raw table to hourly facts with company, written to a fresh fact table."""
    ensure_utc(spark)
    checkpoint_root(spark)
    facts = tracking_facts(read_tracking(spark, folder), job_dimension(read_table(spark, folder, "job")),
                           materialize=True)
    target = run_dir(spark, "facts")
    append_facts(facts, target)
    return read_facts(spark, target).drop("id")


# ----------------------------------------------------------------- reference SQL (DuckDB)


# The whole raw table as one load after the default mark.
TRACKING_FACTS_SQL = f"""
WITH {Q.JOB_COMPANY.strip()},
raw_events AS (
    SELECT {Q.strict_time('ts')} AS event_time, job_id, custom_track, CAST(bid AS DOUBLE) AS bid,
           campaign_id, group_id, publisher_id FROM tracking),
{Q.fact_batch('raw_events', Q.DEFAULT_MARK_SQL).strip()}
SELECT * FROM facts"""

# Latest readable ISO time of the raw table.
LATEST_SOURCE_TIME_SQL = f"SELECT max({Q.iso_time('ts')}) AS latest_time FROM tracking"

# The store after appending the whole raw table's facts on top of the history table.
APPENDED_STORE_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS id, * FROM ({TRACKING_FACTS_SQL}) appended
UNION ALL
SELECT id, job_id, dates, hours, disqualified_application, qualified_application, conversion, company_id, group_id,
       campaign_id, publisher_id, bid_set, clicks, spend_hour, sources, timezone('UTC', updated_at) FROM hourly_facts"""
