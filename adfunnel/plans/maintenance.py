"""Rewriting and replaying the fact store: merge, compaction, export by date, day-by-day backfill
and an hour-by-hour replay of the scheduled loader."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.times import DEFAULT_MARK
from adfunnel.operators.dimensions import company_lookup, job_dimension
from adfunnel.operators.events import batch_events, decoded_messages, is_counted, tracking_events
from adfunnel.operators.facts import compact_facts, fact_rows
from adfunnel.operators.incremental import high_water_mark, read_mark
from adfunnel.operators.metrics import hourly_funnel
from adfunnel.plans import sql_parts as Q
from adfunnel.plans.loading import materialized_facts
from adfunnel.schemas import FACT_COLUMNS, STORED_FACT_SCHEMA
from adfunnel.session import checkpoint_root, ensure_utc, run_dir
from adfunnel.sources.dated_parts import commit, read_manifest
from adfunnel.sources.fact_store import export_by_date, merge_into_store, read_export, read_merged, write_facts
from adfunnel.sources.tables import read_table, read_tracking, table_path
from adfunnel.sources.topic import read_topic

log = logging.getLogger(__name__)


def upsert_store(spark: SparkSession, topic: DataFrame, dimension: DataFrame, root: str,
                 history: DataFrame | None = None) -> DataFrame:
    """Merge the next load batch into the store, rewriting only the dates it touches.

    Returns the store as it stands afterwards.  Its mark is committed with the rows, so no load has to look for it in
    the whole store.  With no new counted event a merged store is left as it is; a history is still brought to one
    row per key.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    manifest = read_manifest(spark, root)
    mark = manifest.progress["mark"] if manifest.number else _mark_text(read_merged(spark, root, history))
    new, keys = materialized_facts(decoded_messages(topic), dimension, mark)
    if keys or manifest.number == 0:
        merge_into_store(new, root, {"mark": _mark_text(new) if keys else mark}, history)
    return read_merged(spark, root)


def _mark_text(rows: DataFrame) -> str:
    return high_water_mark(rows).select(F.col("mark").cast("string")).first()[0]


def upsert_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's fact store after merging the topic's new batch: one row per hour and key.

    The folder's ``hourly_facts`` is the read-only history of a fresh store.
    """
    dimension = job_dimension(read_table(spark, folder, "job"))
    history = read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA)
    store = upsert_store(spark, read_topic(spark, table_path(folder, "topic_messages")), dimension,
                         run_dir(spark, "upsert-store"), history)
    return store.select(*FACT_COLUMNS)


def compact_store(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Rewrite the store (or the history, before any merge) as one row per key."""
    manifest = read_manifest(spark, root)
    stored = read_merged(spark, root, history)
    progress = manifest.progress if manifest.number else {"mark": _mark_text(stored)}
    commit(spark, root, manifest, write_facts(compact_facts(stored), root), progress)
    return read_merged(spark, root)


def compact_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's fact store compacted to one row per hour and key."""
    ensure_utc(spark)
    history = read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA)
    return compact_store(spark, run_dir(spark, "compact-store"), history).select(*FACT_COLUMNS)


def export_facts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact store as one folder per date and read it back."""
    ensure_utc(spark)
    target = run_dir(spark, "export")
    export_by_date(read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA), target)
    return read_export(spark, target)


# ---------------------------------------------------------------- backfill

def backfill_by_day(spark: SparkSession, tracking: DataFrame, dimension: DataFrame, target: str,
                    max_days: int | None = None, dates_per_job: int = 366,
                    dates: list[str] | None = None) -> list[str]:
    """Rebuild facts one event date at a time, oldest first; returns the dates loaded in this call.

    Each date is its own load: its events only, stamped with that date's latest event time.  Dates that ``target``
    already holds are skipped, so a stopped backfill resumes at the first unfinished date.  ``max_days`` limits how
    many dates this call loads.  ``dates`` re-runs exactly those dates from the events as they are now: their old
    rows go, also where no counted event is left.

    Up to ``dates_per_job`` consecutive dates are computed in one job and committed together (1 commits date by
    date); the number changes no result.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    events = batch_events(tracking_events(tracking), DEFAULT_MARK)
    day = F.date_format("event_time", "yyyy-MM-dd")
    manifest = read_manifest(spark, target)
    wanted = events.where(is_counted())
    if dates is not None:
        wanted = wanted.where(day.isin(dates))
    days = sorted(row["day"] for row in wanted.select(day.alias("day")).distinct().collect())
    if dates is None:
        days = [name for name in days if name not in manifest.parts][:max_days]
    elif gone := set(dates) - set(days):
        manifest = commit(spark, target, manifest, {name: parts for name, parts in manifest.parts.items() if name not in gone}, {})
    days = days[:max_days]
    lookup = company_lookup(dimension)
    for start in range(0, len(days), max(1, dates_per_job)):
        chunk = days[start:start + max(1, dates_per_job)]
        funnel = hourly_funnel(events.where(day.isin(chunk))).checkpoint()
        stamps = funnel.groupBy("date").agg(F.max("last_time").alias("updated_at"))  # at most dates_per_job rows
        counted = (funnel.where(F.col("counted") > 0).drop("last_time", "counted", "events", "last_counted_time")
                   .join(F.broadcast(stamps), "date"))
        manifest = commit(spark, target, manifest, manifest.parts | write_facts(fact_rows(counted, lookup), target), {})
        log.info("backfilled %s to %s", chunk[0], chunk[-1])
    return days


def read_backfill(spark: SparkSession, target: str) -> DataFrame:
    return read_merged(spark, target).select(*FACT_COLUMNS)


def backfill_facts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the folder's whole tracking table day by day into a fresh fact table."""
    ensure_utc(spark)
    checkpoint_root(spark)
    target = run_dir(spark, "backfill")
    backfill_by_day(spark, read_tracking(spark, folder), job_dimension(read_table(spark, folder, "job")), target)
    return read_backfill(spark, target)


# ---------------------------------------------------------------- replay

def replay_schedule(hours: list[tuple], initial_mark) -> list[tuple]:
    """Marks of an hourly loader run by run.

    ``hours`` holds, per arrival hour in order, the latest event time of the
    hour's batch-eligible messages and of its counted ones.  A run sees every
    message that arrived before its hour ends; its batch is the messages after
    the current mark.  Its latest batch time is the running maximum of all
    eligible times so far, and it moves the mark only when some counted
    message is after the mark.  Returns ``(hour, mark_before, mark_after)``
    for the runs that appended rows.  The input is one row per hour, so this
    driver-side step is bounded by the calendar span, not the data.
    """
    mark = initial_mark
    p = q = None
    runs = []
    for hour, p_h, q_h in hours:
        p = p_h if p is None or (p_h is not None and p_h > p) else p
        q = q_h if q is None or (q_h is not None and q_h > q) else q
        if q is not None and q > mark:
            runs.append((hour, mark, p))
            mark = p
    return runs


def replay_loads(spark: SparkSession, topic: DataFrame, dimension: DataFrame, initial_mark) -> DataFrame:
    """All rows an hourly loader would have appended, replayed over message arrival hours.

    Only the per-hour summary goes through the driver.  A counted message is
    counted by the run of its own arrival hour if its time is after that
    run's starting mark, and by no run otherwise, so the appended rows are one
    keyed aggregate over (run hour, key) joined to the small run table.
    """
    ensure_utc(spark)
    ev = (decoded_messages(topic, "timestamp")
          .where(F.col("event_time").isNotNull() & F.col("job_id").isNotNull())
          .withColumn("run_hour", F.date_trunc("hour", "timestamp")))
    per_hour = ev.groupBy("run_hour").agg(
        F.max("event_time").alias("p"), F.max(F.when(is_counted(), F.col("event_time"))).alias("q"))
    hours = [(r["run_hour"], r["p"], r["q"]) for r in per_hour.orderBy("run_hour").collect()]
    runs = replay_schedule(hours, initial_mark)
    schema = "run_hour timestamp, mark_before timestamp, updated_at timestamp"
    if not runs:
        return spark.createDataFrame([], STORED_FACT_SCHEMA).select(*FACT_COLUMNS)
    # Built on the driver: one row per counting hour, so broadcasting it is bounded.
    run_table = spark.createDataFrame(runs, schema)
    counted = (ev.where(is_counted()).join(F.broadcast(run_table), "run_hour", "inner")
               .where(F.col("event_time") > F.col("mark_before")))
    funnel = hourly_funnel(counted, extra_keys=("run_hour",)).join(F.broadcast(run_table.drop("mark_before")), "run_hour")
    return fact_rows(funnel.drop("run_hour", "last_time", "counted", "events", "last_counted_time"), dimension)


def replay_hourly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the hourly loader over the folder's topic, starting from its fact store's mark."""
    ensure_utc(spark)
    mark = read_mark(read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA))
    dimension = job_dimension(read_table(spark, folder, "job"))
    return replay_loads(spark, read_topic(spark, table_path(folder, "topic_messages")), dimension, mark)


# ----------------------------------------------------------------- reference SQL (DuckDB)

# The store re-summed to one row per key; company and sources from the key's latest row.
COMPACTED_FACTS_SQL = f"""
WITH {Q.NORMALIZED_FACTS.strip()}
SELECT job_id, dates, hours, CAST(sum(disqualified_application) AS INTEGER) AS disqualified_application,
       CAST(sum(qualified_application) AS INTEGER) AS qualified_application,
       CAST(sum(conversion) AS INTEGER) AS conversion, arg_max(company_id, (updated_at, id)) AS company_id,
       group_id, campaign_id, publisher_id,
       CASE WHEN sum(clicks) > 0 THEN sum(spend_hour) / sum(clicks) ELSE 0.0 END AS bid_set,
       CAST(sum(clicks) AS INTEGER) AS clicks, sum(spend_hour) AS spend_hour,
       arg_max(sources, (updated_at, id)) AS sources, max(updated_at) AS updated_at
FROM nf GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id"""


def merged_facts_sql(new_facts_ctes: str) -> str:
    """Stored rows merged with ``new_facts`` rows (from the given CTEs) into one row per key."""
    return f"""
WITH {Q.NORMALIZED_FACTS.strip()}, {new_facts_ctes.strip()},
allrows AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, clicks, conversion,
           qualified_application, disqualified_application, spend_hour, updated_at, id, false AS is_new FROM nf
    UNION ALL
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, clicks, conversion,
           qualified_application, disqualified_application, spend_hour, updated_at, NULL, true FROM new_facts),
merged AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
           sum(disqualified_application) AS d, sum(qualified_application) AS q, sum(conversion) AS c,
           sum(clicks) AS clicks, sum(spend_hour) AS spend_hour, max(updated_at) AS updated_at,
           max(company_id) FILTER (WHERE is_new) AS new_company,
           arg_max(company_id, (updated_at, id)) FILTER (WHERE NOT is_new) AS old_company
    FROM allrows GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id)
SELECT job_id, dates, hours, CAST(d AS INTEGER) AS disqualified_application, CAST(q AS INTEGER) AS qualified_application,
       CAST(c AS INTEGER) AS conversion, coalesce(new_company, old_company) AS company_id, group_id, campaign_id,
       publisher_id, CASE WHEN clicks > 0 THEN spend_hour / clicks ELSE 0.0 END AS bid_set,
       CAST(clicks AS INTEGER) AS clicks, spend_hour, 'Cassandra' AS sources, updated_at
FROM merged"""


# The store after merging the next load batch.
UPSERTED_FACTS_SQL = merged_facts_sql(f"""
{Q.STORE_MARK.strip()}, {Q.JOB_COMPANY.strip()}, {Q.DECODED_MESSAGES.strip()},
{Q.fact_batch('message_events', '(SELECT mark FROM store_mark)').strip()},
new_facts AS (SELECT * FROM facts)""")

# The store exported and read back: the stored rows themselves.
EXPORTED_FACTS_SQL = """
SELECT id, job_id, dates, hours, disqualified_application, qualified_application, conversion, company_id,
       group_id, campaign_id, publisher_id, bid_set, clicks, spend_hour, sources, timezone('UTC', updated_at) AS updated_at
FROM hourly_facts"""

# One load per event date, each stamped with its own date's latest event time.
BACKFILLED_FACTS_SQL = f"""
WITH {Q.JOB_COMPANY.strip()},
ev AS (SELECT {Q.strict_time('ts')} AS event_time, job_id, custom_track, coalesce(CAST(bid AS DOUBLE), 0) AS bid,
              coalesce(campaign_id, 0) AS ca, coalesce(group_id, 0) AS g, coalesce(publisher_id, 0) AS p
       FROM tracking),
batch AS (SELECT *, CAST(event_time AS DATE) AS d FROM ev
          WHERE event_time IS NOT NULL AND event_time > {Q.DEFAULT_MARK_SQL} AND job_id IS NOT NULL),
stamps AS (SELECT d, max(event_time) AS updated_at FROM batch GROUP BY d),
agg AS (
    SELECT job_id, d, hour(event_time) AS h, p, ca, g,
           count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS spend,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conv,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qual,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS unq
    FROM batch WHERE custom_track IN {Q.COUNTED_SQL} GROUP BY job_id, d, h, p, ca, g)
SELECT a.job_id, strftime(a.d, '%Y-%m-%d') AS dates, CAST(h AS INTEGER) AS hours,
       CAST(unq AS INTEGER) AS disqualified_application, CAST(qual AS INTEGER) AS qualified_application,
       CAST(conv AS INTEGER) AS conversion, coalesce(jc.company_id, 0) AS company_id, g AS group_id,
       ca AS campaign_id, p AS publisher_id, CASE WHEN clicks > 0 THEN spend / clicks ELSE 0.0 END AS bid_set,
       CAST(clicks AS INTEGER) AS clicks, CAST(spend AS DOUBLE) AS spend_hour, 'Cassandra' AS sources,
       s.updated_at
FROM agg a JOIN stamps s ON s.d = a.d LEFT JOIN job_company jc ON jc.job_id = a.job_id"""
