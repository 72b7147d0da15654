"""Loads and publishes that remember what they took, so that every message and event counts once.

The mark-based load drops events that are not after the store's latest time, and a publish by time sends its rows again.
Here a run's rows and its progress are committed together: offsets per topic partition for loads, keys per insert date for
publishes.  A run that stops before its commit has changed nothing, and the next one takes the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.messages import decode_event_json, encode_event_json, message_key
from adfunnel.functions.times import DEFAULT_MARK, iso_time, time_literal
from adfunnel.operators.dimensions import job_dimension
from adfunnel.operators.events import decoded_messages, require_job, require_timestamp
from adfunnel.operators.facts import fact_rows
from adfunnel.operators.metrics import hourly_funnel
from adfunnel.plans import sql_parts as Q
from adfunnel.schemas import FACT_SCHEMA
from adfunnel.session import ensure_utc, run_dir
from adfunnel.sources.dated_parts import NO_DATE, Manifest, commit, read_manifest, read_parts, with_parts, write_parts
from adfunnel.sources.tables import read_table, read_tracking, table_path
from adfunnel.sources.topic import DEFAULT_TOPIC, read_topic
from adfunnel.sources.tracking_store import uuid_insert_date

log = logging.getLogger(__name__)

LOADED_SCHEMA = "load_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
SENT_SCHEMA = "create_time string, publish_date date, key string, value string"
UNREAD_COLUMNS = ["load_date", "job_id", "dates", "hours", "disqualified_application", "qualified_application", "conversion",
                  "company_id", "group_id", "campaign_id", "publisher_id", "bid_set", "clicks", "spend_hour"]


# ---------------------------------------------------------------- loads by offset


def next_offsets(manifest: Manifest, topic: str = DEFAULT_TOPIC) -> str:
    """Where the next load begins, as the ``startingOffsets`` option of a Kafka read.

    Partitions without progress are missing; add them as -2 (earliest) for a topic that has gained partitions.
    """
    return json.dumps({topic: {partition: last + 1 for partition, last in manifest.progress.get("offsets", {}).items()}})


def _last_taken(offsets: dict[str, int]) -> Column:
    """The last offset taken from a row's partition, or -1."""
    if not offsets:
        return F.lit(-1)
    known = F.create_map(*[F.lit(x) for partition, last in offsets.items() for x in (int(partition), last)])
    return F.coalesce(F.element_at(known, F.col("partition")), F.lit(-1))


def load_unread(spark: SparkSession, topic: DataFrame, dimension: DataFrame, root: str, until: dt.date | None = None,
                loads_per_commit: int = 31) -> Manifest:
    """Load what no earlier load took, one load per arrival date, oldest first, up to ``until``.

    A date's load takes the messages up to the greatest offset that had arrived in their partition by the end of that
    date, whatever their event times.  Facts and offsets of up to ``loads_per_commit`` dates are computed in one job and
    committed together; the number changes no result.  Without new messages nothing is written.
    """
    ensure_utc(spark)
    manifest = read_manifest(spark, root)
    unread = topic.where(F.col("offset") > _last_taken(manifest.progress.get("offsets", {})))
    # One row per partition and arrival date.
    arrived = (unread.groupBy(F.to_date("timestamp").alias("day"), "partition").agg(F.max("offset").alias("last")).collect())
    days = sorted({row["day"] for row in arrived if until is None or row["day"] <= until})
    for start in range(0, len(days), loads_per_commit):
        offsets = dict(manifest.progress.get("offsets", {}))
        ranges = []
        for day in days[start:start + loads_per_commit]:
            for row in arrived:
                partition = str(row["partition"])
                if row["day"] == day and row["last"] > offsets.get(partition, -1):
                    ranges.append((day, row["partition"], offsets.get(partition, -1), row["last"]))
                    offsets[partition] = row["last"]
        # At most loads_per_commit rows per partition of the topic.
        taken = F.broadcast(spark.createDataFrame(ranges, "load_date date, part int, above long, upto long"))
        within = (F.col("partition") == F.col("part")) & (F.col("offset") > F.col("above")) & (F.col("offset") <= F.col("upto"))
        events = decoded_messages(topic, "partition", "offset").join(taken, within)
        funnel = hourly_funnel(require_job(require_timestamp(events)), ("load_date",)).where(F.col("counted") > 0)
        facts = fact_rows(funnel.withColumn("updated_at", F.col("last_counted_time")), dimension, extra=("load_date",))
        parts = write_parts(facts, root, "load_date")
        manifest = commit(spark, root, manifest, with_parts(manifest.parts, parts), {**manifest.progress, "offsets": offsets})
        log.info("loaded messages that arrived up to %s", days[min(start + loads_per_commit, len(days)) - 1])
    return manifest


def read_loads(spark: SparkSession, root: str) -> DataFrame:
    """All facts that :func:`load_unread` has committed, with the date of their load."""
    return read_parts(spark, root, read_manifest(spark, root), LOADED_SCHEMA)


def load_unread_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's topic loaded day by day into a fresh store: late events count in the load that finds them."""
    root = run_dir(spark, "unread-loads")
    load_unread(spark, read_topic(spark, table_path(folder, "topic_messages")), job_dimension(read_table(spark, folder, "job")), root)
    return read_loads(spark, root).select(UNREAD_COLUMNS)


# ---------------------------------------------------------------- publishes by insert date


def publish_unsent(spark: SparkSession, tracking: DataFrame, root: str, mark=DEFAULT_MARK, dates_per_commit: int = 31) -> int:
    """Send the rows that no earlier publish sent to the topic under ``root``; returns how many.

    Rows with a job and a readable time after ``mark`` are sent, insert date by insert date, rows of unknown date last.
    The progress holds, per insert date, the number of rows sent and a sum of their key hashes.  A date whose rows
    still give the same two numbers is skipped without looking at its keys; of a date that has grown only the new
    keys are sent.
    """
    ensure_utc(spark)
    manifest = read_manifest(spark, root)
    rows = (tracking.where((iso_time("ts") > time_literal(mark)) & F.col("job_id").isNotNull())
            .withColumn("publish_date", uuid_insert_date()))
    # One row per insert date.
    found = (rows.groupBy("publish_date").agg(F.count("*").alias("n"), F.sum(F.xxhash64("create_time").cast("decimal(38,0)")).alias("keys"))
             .collect())
    known = manifest.progress.get("sent", {})
    state = {str(row["publish_date"]): [row["n"], str(row["keys"])] for row in found}
    changed = sorted((row["publish_date"] for row in found if known.get(str(row["publish_date"])) != state[str(row["publish_date"])]),
                     key=lambda day: (day is None, day))
    sent = 0
    for start in range(0, len(changed), dates_per_commit):
        days = changed[start:start + dates_per_commit]
        unknown = F.col("publish_date").isNull() if None in days else F.lit(False)
        new = rows.where(unknown | F.col("publish_date").isin([day for day in days if day is not None]))
        grown = {NO_DATE if day is None else str(day) for day in days if str(day) in known}
        if grown:
            new = new.join(read_parts(spark, root, manifest, SENT_SCHEMA, grown).select("create_time"), "create_time", "left_anti")
        messages = new.select("create_time", "publish_date", message_key("job_id").alias("key"), encode_event_json().alias("value"))
        parts = write_parts(messages, root, "publish_date")
        before = read_parts(spark, root, manifest, SENT_SCHEMA, grown).count() if grown else 0
        progress = {**manifest.progress, "sent": known | {str(day): state[str(day)] for day in days}}
        manifest = commit(spark, root, manifest, with_parts(manifest.parts, parts), progress)
        known = manifest.progress["sent"]
        sent += sum(state[str(day)][0] for day in days) - before
    return sent


def read_sent(spark: SparkSession, root: str) -> DataFrame:
    """The messages that :func:`publish_unsent` has committed, with the date of their publish."""
    return read_parts(spark, root, read_manifest(spark, root), SENT_SCHEMA).drop("create_time")


def publish_unsent_events(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's tracking rows published by insert date into a fresh topic, read back and decoded."""
    root = run_dir(spark, "unsent-topic")
    publish_unsent(spark, read_tracking(spark, folder), root)
    return read_sent(spark, root).withColumn("m", decode_event_json("value")).select("publish_date", "key", "m.*")


# ----------------------------------------------------------------- reference SQL (DuckDB)


# Per arrival date: the messages up to the greatest offset seen by then that no earlier date took, as hourly facts.
UNREAD_LOADS_SQL = f"""
WITH {Q.JOB_COMPANY.strip()}, {Q.DECODED_MESSAGES.strip()},
arrived AS (
    SELECT partition, CAST(arrival AS DATE) AS load_date, max("offset") AS last FROM messages GROUP BY ALL),
loaded AS (
    SELECT e.*, (SELECT min(a.load_date) FROM arrived a WHERE a.partition = e.partition AND a.last >= e."offset") AS load_date
    FROM message_events e WHERE event_time IS NOT NULL AND job_id IS NOT NULL AND custom_track IN {Q.COUNTED_SQL}),
counts AS (
    SELECT load_date, job_id, strftime(event_time, '%Y-%m-%d') AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
           coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
           count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0.0) AS spend_hour
    FROM loaded GROUP BY ALL)
SELECT c.*, coalesce(j.company_id, 0) AS company_id, CASE WHEN clicks > 0 THEN spend_hour / clicks ELSE 0.0 END AS bid_set
FROM counts c LEFT JOIN job_company j USING (job_id)"""

INSERT_SECONDS = ("(CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT)"
                  " // 10000000 - 12219292800)")
INSERT_DATE_SQL = (f"CASE WHEN regexp_full_match(create_time, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-1[0-9a-fA-F]{{3}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')"
                   f" THEN CAST(make_timestamp({INSERT_SECONDS} * 1000000) AS DATE) END")

# Every row with a job and a readable time, once, under its insert date.
UNSENT_EVENTS_SQL = f"""
SELECT {INSERT_DATE_SQL} AS publish_date, CAST(job_id AS VARCHAR) AS key, ts, job_id, custom_track, coalesce(CAST(bid AS DOUBLE), 0.0) AS bid,
       campaign_id, group_id, publisher_id, 'cassandra' AS source
FROM tracking WHERE job_id IS NOT NULL AND {Q.iso_time('ts')} > {Q.DEFAULT_MARK_SQL}"""
