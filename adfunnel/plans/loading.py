"""Loading topic messages into the hourly fact store.

One load: read the store's mark, read the whole topic, decode, keep events
after the mark with a job, count the funnel per hour and key in one keyed
aggregate, add the job's company, and append the 15 fact columns.  The
per-key funnel is checkpointed once, so the batch time, the emptiness check,
the append and the returned rows all reuse one pass over the topic.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.times import time_literal
from adfunnel.operators import topic_reports
from adfunnel.operators.dimensions import empty_job_dimension, job_dimension
from adfunnel.operators.events import batch_events, decoded_messages
from adfunnel.operators.facts import fact_rows
from adfunnel.operators.incremental import read_mark
from adfunnel.operators.metrics import hourly_funnel, stamp_batch_time
from adfunnel.schemas import STORED_FACT_SCHEMA
from adfunnel.session import checkpoint_root, ensure_utc, run_dir
from adfunnel.sources.fact_store import append_facts, read_facts, with_history
from adfunnel.sources.jdbc import read_fact_mark
from adfunnel.sources.tables import read_table, table_path
from adfunnel.sources.topic import read_topic
from adfunnel.plans import sql_parts as Q

log = logging.getLogger(__name__)


def facts_from_events(events: DataFrame, dimension: DataFrame, mark, materialize: bool = False) -> DataFrame:
    """Fact rows of one batch of typed events (any origin) after ``mark``.

    With ``materialize`` the per-key funnel is checkpointed first (see
    :func:`materialized_facts`); otherwise the plan stays lazy.
    """
    if materialize:
        return materialized_facts(events, dimension, mark)[0]
    return fact_rows(stamp_batch_time(hourly_funnel(batch_events(events, mark))), dimension)


def materialized_facts(events: DataFrame, dimension: DataFrame, mark) -> tuple[DataFrame, int]:
    """Fact rows of one batch and their number, from a checkpointed per-key funnel.

    The events are scanned and shuffled once into the funnel, which is
    written to the shared checkpoint folder.  One aggregate over the
    pre-aggregated keys then gives both the batch time and the number of
    counted keys, so the batch time enters the rows as a literal and an
    empty batch is known without another pass.
    """
    funnel = hourly_funnel(batch_events(events, mark)).checkpoint()
    counted, keys = stamp_from_summary(funnel)
    return fact_rows(counted, dimension), keys


def stamp_from_summary(funnel: DataFrame) -> tuple[DataFrame, int]:
    """Counted keys of a materialized funnel stamped with the batch time, and how many there are.

    One aggregate over the pre-aggregated keys returns both, so the batch
    time enters the rows as a literal.
    """
    summary = funnel.agg(F.max("last_time").alias("stamp"), F.count_if(F.col("counted") > 0).alias("keys")).first()
    stamp = time_literal(summary["stamp"]) if summary["stamp"] else F.lit(None).cast("timestamp")
    counted = (funnel.where(F.col("counted") > 0).drop("last_time", "counted", "events", "last_counted_time")
               .withColumn("updated_at", stamp))
    return counted, summary["keys"]


def open_job_dimension(spark: SparkSession, opener: Callable[[], DataFrame], fallback: bool = False) -> DataFrame:
    """The job dimension from ``opener``; an error is raised unless the empty fallback was asked for."""
    try:
        job = opener()
        dimension = job_dimension(job)
        dimension.schema  # resolve now so a missing table fails here
        return dimension
    except Exception:
        if not fallback:
            raise
        log.warning("job dimension could not be opened; loading with the empty fallback dimension")
        return empty_job_dimension(spark)


def load_facts(spark: SparkSession, topic: DataFrame, dimension: DataFrame, store: str | None,
               fmt: str = "parquet", mark=None, history: DataFrame | None = None,
               **store_options: str) -> DataFrame:
    """Append one batch of facts to the store; returns the appended rows (empty when none qualified).

    The mark is read from the store's rows and, when given, a read-only
    ``history`` table of earlier loads.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    if mark is None:
        if fmt == "jdbc":
            # The database computes its greatest updated_at; only one row crosses the connection.
            options = dict(store_options)
            url, table = options.pop("url"), options.pop("dbtable")
            mark = read_fact_mark(spark, url, table, **options)
            if history is not None:
                mark = max(mark, read_mark(history))
        else:
            mark = read_mark(with_history(read_facts(spark, store, fmt, **store_options), history))
    facts, keys = materialized_facts(decoded_messages(topic), dimension, mark)
    if keys == 0:
        log.info("no counted event after %s: nothing appended", mark)
        return facts
    append_facts(facts, store, fmt, **store_options)
    return facts


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA)


def load_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's topic on top of its ``hourly_facts`` history; returns the appended rows.

    The rows go to a fresh live folder of the store; the history table is only read.
    """
    ensure_utc(spark)
    dimension = open_job_dimension(spark, lambda: read_table(spark, folder, "job"))
    return load_facts(spark, read_topic(spark, table_path(folder, "topic_messages")), dimension,
                      run_dir(spark, "fact-store"), history=_history(spark, folder))


def job_dimension_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The load with the explicitly requested empty dimension: every company_id is 0."""
    ensure_utc(spark)
    missing = run_dir(spark, "job-unavailable")
    dimension = open_job_dimension(spark, lambda: spark.read.parquet(missing), fallback=True)
    return load_facts(spark, read_topic(spark, table_path(folder, "topic_messages")), dimension,
                      run_dir(spark, "fact-store"), history=_history(spark, folder))


def _store_mark(spark: SparkSession, folder: str):
    return read_mark(read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA))


def load_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date of the next load: batch events, fact keys, type counts, spend and company-0 keys."""
    ensure_utc(spark)
    mark = _store_mark(spark, folder)
    events = decoded_messages(read_topic(spark, table_path(folder, "topic_messages")))
    dimension = job_dimension(read_table(spark, folder, "job"))
    return topic_reports.load_control_totals(batch_events(events, mark), dimension)


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the messages that the next load drops as late in a table of their own, and count them per event date."""
    ensure_utc(spark)
    target = run_dir(spark, "late-events")
    topic_reports.late_events(read_topic(spark, table_path(folder, "topic_messages")), _store_mark(spark, folder)).write.parquet(target)
    return topic_reports.late_event_report(spark.read.parquet(target))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every message the next load would not count, with its first failing reason, to a quarantine table."""
    ensure_utc(spark)
    mark = _store_mark(spark, folder)
    rejected = topic_reports.quarantine_bad_messages(read_topic(spark, table_path(folder, "topic_messages")), mark)
    target = run_dir(spark, "quarantine")
    rejected.write.parquet(target)
    return spark.read.parquet(target)


# ----------------------------------------------------------------- reference SQL (DuckDB)


# Rows one load appends: topic after the store's mark, funnel per key, company from the job.
LOADED_FACTS_SQL = f"""
WITH {Q.STORE_MARK.strip()}, {Q.JOB_COMPANY.strip()}, {Q.DECODED_MESSAGES.strip()},
{Q.fact_batch('message_events', '(SELECT mark FROM store_mark)').strip()}
SELECT * FROM facts"""

# The same load with an empty job dimension.
FALLBACK_FACTS_SQL = f"""
WITH {Q.STORE_MARK.strip()},
job_company AS (SELECT CAST(NULL AS INTEGER) AS job_id, CAST(NULL AS INTEGER) AS company_id WHERE false),
{Q.DECODED_MESSAGES.strip()},
{Q.fact_batch('message_events', '(SELECT mark FROM store_mark)').strip()}
SELECT * FROM facts"""

# Per event date of the next load's batch: events, fact keys, type counts, spend, keys of company 0.
LOAD_CONTROL_TOTALS_SQL = f"""
WITH {Q.STORE_MARK.strip()}, {Q.JOB_COMPANY.strip()}, {Q.DECODED_MESSAGES.strip()},
batch AS (
    SELECT * FROM message_events
    WHERE event_time IS NOT NULL AND event_time > (SELECT mark FROM store_mark) AND job_id IS NOT NULL),
keyed AS (
    SELECT job_id, CAST(event_time AS DATE) AS d, hour(event_time) AS h, coalesce(publisher_id, 0) AS p,
           coalesce(campaign_id, 0) AS ca, coalesce(group_id, 0) AS g, custom_track, coalesce(bid, 0) AS bid
    FROM batch WHERE custom_track IN {Q.COUNTED_SQL}),
fact_keys AS (
    SELECT DISTINCT k.job_id, d, h, p, ca, g, jc.company_id
    FROM keyed k LEFT JOIN job_company jc ON jc.job_id = k.job_id),
per_date AS (
    SELECT d, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified,
           coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS spend
    FROM keyed GROUP BY d),
keys_per_date AS (
    SELECT d, count(*) AS fact_rows, count(*) FILTER (WHERE company_id IS NULL) AS company_zero
    FROM fact_keys GROUP BY d),
events_per_date AS (SELECT CAST(event_time AS DATE) AS d, count(*) AS batch_events FROM batch GROUP BY 1)
SELECT strftime(p.d, '%Y-%m-%d') AS dates, e.batch_events, k.fact_rows, p.clicks, p.conversion, p.qualified,
       p.disqualified, CAST(p.spend AS DOUBLE) AS spend, k.company_zero
FROM per_date p JOIN keys_per_date k ON k.d = p.d JOIN events_per_date e ON e.d = p.d"""

# Messages the load drops because their time is not after the store's mark, per event date.
LATE_EVENTS_SQL = f"""
WITH {Q.STORE_MARK.strip()}, {Q.DECODED_MESSAGES.strip()}
SELECT strftime(event_time, '%Y-%m-%d') AS dates, count(*) AS late_messages,
       count(*) FILTER (WHERE custom_track IN {Q.COUNTED_SQL}) AS late_counted,
       CAST(max(floor((epoch_us(arrival) - epoch_us(event_time)) / 1000000.0)) AS BIGINT) AS max_arrival_lag_s
FROM message_events
WHERE event_time IS NOT NULL AND job_id IS NOT NULL AND event_time <= (SELECT mark FROM store_mark)
GROUP BY 1"""


def _reasons(with_mark: bool) -> str:
    mark = "WHEN event_time <= (SELECT mark FROM store_mark) THEN 'not_after_mark'" if with_mark else ""
    return f"""CASE WHEN j IS NULL THEN 'undecodable' WHEN event_time IS NULL THEN 'bad_time'
                WHEN job_id IS NULL THEN 'no_job' {mark}
                WHEN custom_track IS NULL OR custom_track NOT IN {Q.COUNTED_SQL} THEN 'uncounted_type' END"""


# Every message the next load would not count, with the first check it fails.
QUARANTINED_MESSAGES_SQL = f"""
WITH {Q.STORE_MARK.strip()}, {Q.DECODED_MESSAGES.strip()}
SELECT partition, "offset", reason FROM (
    SELECT partition, "offset", {_reasons(True)} AS reason FROM message_events) r
WHERE reason IS NOT NULL"""

# The same checks without a mark, as the quarantine stream applies them.
STREAM_QUARANTINED_MESSAGES_SQL = f"""
WITH {Q.DECODED_MESSAGES.strip()}
SELECT partition, "offset", reason FROM (
    SELECT partition, "offset", {_reasons(False)} AS reason FROM message_events) r
WHERE reason IS NOT NULL"""
