"""Single steps of the load, each run over the whole raw tracking table or the entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.functions.times import event_time, format_event_time as format_time, iso_time
from adfunnel.operators import dimensions as D
from adfunnel.operators import events as EV
from adfunnel.operators import metrics as M
from adfunnel.plans import sql_parts as Q
from adfunnel.session import ensure_utc, run_dir
from adfunnel.sources.tables import read_table, read_tracking
from adfunnel.sources.tracking_store import read_tracking_store, write_tracking


def _tracking(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_tracking(spark, folder)


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracking row with a strict event time and a job id."""
    events = EV.tracking_events(_tracking(spark, folder))
    return EV.require_job(EV.require_timestamp(events))


def filter_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking rows of the four counted types."""
    return EV.filter_event_type(_tracking(spark, folder)).select("create_time", "custom_track")


def fill_event_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Counted rows with missing ids as 0 and a click's missing bid as 0."""
    rows = EV.filter_event_type(_tracking(spark, folder)).select(
        "create_time", "custom_track", "job_id", "campaign_id", "group_id", "publisher_id", "bid")
    return EV.fill_event_defaults(rows)


def date_hour_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's strict event time with its UTC date and hour."""
    rows = _tracking(spark, folder).select("create_time", event_time("ts").alias("event_time"))
    return EV.date_hour_bucket(rows)


def normalize_iso_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's time read as ISO-8601 in UTC."""
    return _tracking(spark, folder).select("create_time", iso_time("ts").alias("iso_time"))


def format_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each readable time written back in the loader's millisecond pattern."""
    t = iso_time("ts")
    return _tracking(spark, folder).where(t.isNotNull()).select("create_time", format_time(t).alias("ts_text"))


def hourly_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, bid total and mean bid per hourly key."""
    return M.hourly_clicks(_batch(spark, folder))


def hourly_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion events per hourly key."""
    return M.hourly_type_count(_batch(spark, folder), "conversion", "conversions")


def hourly_qualified(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified events per hourly key."""
    return M.hourly_type_count(_batch(spark, folder), "qualified", "qualified")


def hourly_unqualified(spark: SparkSession, folder: str) -> DataFrame:
    """Unqualified events per hourly key."""
    return M.hourly_type_count(_batch(spark, folder), "unqualified", "unqualified")


def merge_metric_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The per-type frames computed separately, then merged on the hourly key."""
    batch = _batch(spark, folder)
    frames = [M.hourly_clicks(batch)] + [M.hourly_type_count(batch, t, m) for t, m in M.TYPE_MEASURES.items()]
    return M.merge_metric_frames(frames)


def dimension_int_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Integer campaign and group ids of the job table, duplicates kept."""
    return D.dimension_int_keys(read_table(spark, folder, "job"))


def distinct_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Every publisher id once."""
    return D.distinct_publishers(read_table(spark, folder, "master_publisher"))


def require_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Key counts behind the event draw; raises when a key set is empty."""
    report = D.require_dimensions(read_table(spark, folder, "job"), read_table(spark, folder, "master_publisher"))
    return D.assert_dimensions(report)


def tracking_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tracking rows into an empty event store, then retry the same batch; read the store back."""
    batch = _tracking(spark, folder)
    store = run_dir(spark, "tracking-store")
    write_tracking(batch, store)
    write_tracking(batch, store)
    return read_tracking_store(spark, store)


def project_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracking row, its key and the seven tracker fields a message carries, as stored."""
    tracking = _tracking(spark, folder)
    return tracking.select("create_time", *EV.project_event_fields(tracking).columns)


# ----------------------------------------------------------------- reference SQL (DuckDB)

# Rows of the four counted types.
FILTERED_EVENT_TYPES_SQL = f"SELECT create_time, custom_track FROM tracking WHERE custom_track IN {Q.COUNTED_SQL}"

# Counted rows with ids defaulted to 0 and a click's missing bid to 0.
FILLED_EVENT_DEFAULTS_SQL = f"""
SELECT create_time, custom_track, coalesce(job_id, 0) AS job_id, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, coalesce(publisher_id, 0) AS publisher_id,
       CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) ELSE bid END AS bid
FROM tracking WHERE custom_track IN {Q.COUNTED_SQL}"""

# Strict event time with its UTC date and hour.
DATE_HOUR_BUCKETS_SQL = f"""
SELECT create_time, event_time, CAST(event_time AS DATE) AS date, CAST(hour(event_time) AS INTEGER) AS hour
FROM (SELECT create_time, {Q.strict_time('ts')} AS event_time FROM tracking) t"""

# ISO read of every row's time text.
ISO_TIMES_SQL = f"SELECT create_time, {Q.iso_time('ts')} AS iso_time FROM tracking"

# Readable times written back with millisecond precision, cut not rounded.
FORMATTED_EVENT_TIMES_SQL = f"""
SELECT create_time, strftime(t, '%Y-%m-%d %H:%M:%S.') || lpad(CAST(millisecond(t) % 1000 AS VARCHAR), 3, '0') AS ts_text
FROM (SELECT create_time, {Q.iso_time('ts')} AS t FROM tracking) x WHERE t IS NOT NULL"""

_KEYED = f"""
keyed AS (
    SELECT job_id, CAST(event_time AS DATE) AS date, CAST(hour(event_time) AS INTEGER) AS hour,
           coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id, custom_track, coalesce(CAST(bid AS DOUBLE), 0) AS bid
    FROM (SELECT *, {Q.strict_time('ts')} AS event_time FROM tracking) t
    WHERE event_time IS NOT NULL AND job_id IS NOT NULL)"""
_KEY = "job_id, date, hour, publisher_id, campaign_id, group_id"

# Click count, mean bid and bid total per hourly key.
HOURLY_CLICKS_SQL = f"""
WITH {_KEYED.strip()}
SELECT {_KEY}, avg(bid) AS bid_set, count(*) AS clicks, sum(bid) AS spend_hour
FROM keyed WHERE custom_track = 'click' GROUP BY ALL"""


def _type_count_sql(event_type: str, measure: str) -> str:
    return f"""
WITH {_KEYED.strip()}
SELECT {_KEY}, count(*) AS {measure} FROM keyed WHERE custom_track = '{event_type}' GROUP BY ALL"""


HOURLY_CONVERSIONS_SQL = _type_count_sql("conversion", "conversions")
HOURLY_QUALIFIED_SQL = _type_count_sql("qualified", "qualified")
HOURLY_UNQUALIFIED_SQL = _type_count_sql("unqualified", "unqualified")

# Per-type frames merged with full outer joins; absent measures stay null.
MERGED_METRIC_FRAMES_SQL = f"""
WITH {_KEYED.strip()},
c AS (SELECT {_KEY}, avg(bid) AS bid_set, count(*) AS clicks, sum(bid) AS spend_hour
      FROM keyed WHERE custom_track = 'click' GROUP BY ALL),
v AS (SELECT {_KEY}, count(*) AS conversions FROM keyed WHERE custom_track = 'conversion' GROUP BY ALL),
q AS (SELECT {_KEY}, count(*) AS qualified FROM keyed WHERE custom_track = 'qualified' GROUP BY ALL),
u AS (SELECT {_KEY}, count(*) AS unqualified FROM keyed WHERE custom_track = 'unqualified' GROUP BY ALL)
SELECT {_KEY}, bid_set, clicks, spend_hour, conversions, qualified, unqualified
FROM c FULL OUTER JOIN v USING ({_KEY}) FULL OUTER JOIN q USING ({_KEY}) FULL OUTER JOIN u USING ({_KEY})"""

# Integer campaign and group ids of the job table, duplicates kept.
DIMENSION_INT_KEYS_SQL = f"""
SELECT kind, id FROM (
    SELECT 'campaign' AS kind, {Q.int_text('campaign_id')} AS id FROM job
    UNION ALL SELECT 'group' AS kind, {Q.int_text('group_id')} AS id FROM job) k
WHERE id IS NOT NULL"""

# Every publisher id once.
DISTINCT_PUBLISHERS_SQL = "SELECT DISTINCT id AS publisher_id FROM master_publisher"

# Key counts behind the event draw.
REQUIRED_DIMENSIONS_SQL = f"""
SELECT key_set, keys, keys > 0 AS ok FROM (
    SELECT 'job' AS key_set, count(id) AS keys FROM job
    UNION ALL SELECT 'campaign', count({Q.int_text('campaign_id')}) FROM job
    UNION ALL SELECT 'group', count({Q.int_text('group_id')}) FROM job
    UNION ALL SELECT 'publisher', count(id) FROM master_publisher) k"""

# The tracker fields a message carries, per row.
PROJECTED_EVENT_FIELDS_SQL = "SELECT create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id FROM tracking"

# The event store after a write and a retry: one row per create_time.
STORED_TRACKING_SQL = "SELECT * FROM tracking WHERE create_time IS NOT NULL"
