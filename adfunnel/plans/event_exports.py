"""What analysts and accountants take from the raw events: a cleaned copy and the publishers' billable clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.times import format_event_time, iso_time
from adfunnel.operators import invoices
from adfunnel.plans import sql_parts as Q
from adfunnel.schemas import TRACKING_SCHEMA
from adfunnel.session import ensure_utc, run_dir
from adfunnel.sources.event_csv import read_event_csv, write_event_csv
from adfunnel.sources.tables import read_table, read_tracking

EVENT_TYPES = ("click", "conversion", "qualified", "unqualified")
ZERO_FILLED = ("bid", "campaign_id", "group_id", "publisher_id")


def usable_events(tracking: DataFrame) -> DataFrame:
    """Events with a job, a readable time and a known type, these cleaned, and missing numbers as 0."""
    cleaned = {"ts": format_event_time(iso_time("ts")), "custom_track": F.lower(F.trim("custom_track")),
               **{name: F.coalesce(name, F.lit(0)) for name in ZERO_FILLED}}
    return (tracking.where(F.col("job_id").isNotNull() & iso_time("ts").isNotNull() & cleaned["custom_track"].isin(*EVENT_TYPES))
            .withColumns(cleaned))


def clean_tracking_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the folder's usable raw events as CSV files and read them back."""
    path = run_dir(spark, "clean-events")
    write_event_csv(usable_events(read_tracking(ensure_utc(spark), folder)), path)
    return read_event_csv(spark, path, TRACKING_SCHEMA)


def publisher_invoice_check(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks that each publisher of the folder may bill, per day in its own time zone."""
    return invoices.billable_clicks(read_tracking(ensure_utc(spark), folder), read_table(spark, folder, "master_publisher"))


# ----------------------------------------------------------------- reference SQL (DuckDB)


CLEAN_EVENTS_SQL = f"""
SELECT * REPLACE (strftime({Q.iso_time('ts')}, '%Y-%m-%d %H:%M:%S.%g') AS ts, lower(trim(custom_track, ' ')) AS custom_track,
                  coalesce(bid, 0) AS bid, coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
                  coalesce(publisher_id, 0) AS publisher_id)
FROM tracking
WHERE job_id IS NOT NULL AND {Q.iso_time('ts')} IS NOT NULL AND lower(trim(custom_track, ' ')) IN {Q.COUNTED_SQL}"""

# Billable times found one after the other: the first of a series, then always the next at least a day later.
INVOICE_SQL = f"""
WITH RECURSIVE {Q.TRACKING_EVENTS.strip()},
clicks AS (
    SELECT uid, job_id, publisher_id, event_time AS t, create_time, coalesce(bid, 0) AS bid FROM tracking_events
    WHERE custom_track = 'click' AND publisher_id IS NOT NULL AND event_time IS NOT NULL),
billed AS (
    SELECT uid, job_id, publisher_id, min(t) AS t FROM clicks WHERE uid IS NOT NULL AND job_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT b.uid, b.job_id, b.publisher_id, min(c.t) AS t
    FROM billed b JOIN clicks c ON c.uid = b.uid AND c.job_id = b.job_id AND c.publisher_id = b.publisher_id AND c.t >= b.t + INTERVAL 24 HOUR
    GROUP BY b.uid, b.job_id, b.publisher_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid, job_id, publisher_id, t ORDER BY create_time, bid) AS place FROM clicks),
marked AS (
    SELECT r.*, r.uid IS NULL OR r.job_id IS NULL OR (b.t IS NOT NULL AND place = 1) AS billable
    FROM ranked r LEFT JOIN billed b ON b.uid = r.uid AND b.job_id = r.job_id AND b.publisher_id = r.publisher_id AND b.t = r.t),
zones AS (
    SELECT id AS publisher_id, min(time_zone) AS z, regexp_extract(min(time_zone), '^\\(?(UTC|GMT)?([+-][0-9]+)(:([0-9]+))?', ['utc', 'h', 'm', 'minutes']) AS o
    FROM master_publisher GROUP BY id),
placed AS (
    SELECT m.*, CASE
        WHEN z LIKE '%Baja California%' THEN timezone('America/Tijuana', timezone('UTC', t))
        WHEN z LIKE '%Alaska%' THEN timezone('America/Anchorage', timezone('UTC', t))
        WHEN z LIKE '%Pacific%' THEN timezone('America/Los_Angeles', timezone('UTC', t))
        WHEN z LIKE '%SE Asia%' THEN timezone('Asia/Bangkok', timezone('UTC', t))
        WHEN o.h <> '' THEN t + to_minutes(TRY_CAST(o.h AS INTEGER) * 60 + CASE WHEN o.h LIKE '-%' THEN -1 ELSE 1 END * coalesce(TRY_CAST(o.minutes AS INTEGER), 0))
        ELSE t END AS local_time
    FROM marked m LEFT JOIN zones USING (publisher_id))
SELECT publisher_id, CAST(local_time AS DATE) AS local_date, count(*) AS clicks, count(*) FILTER (WHERE NOT billable) AS repeat_clicks,
       CAST(sum(bid) AS DOUBLE) AS spend, CAST(coalesce(sum(bid) FILTER (WHERE billable), 0) AS DOUBLE) AS billable_spend
FROM placed GROUP BY ALL"""
