"""From raw rows or topic messages to clean, typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.messages import decode_event_json
from adfunnel.functions.times import event_time, time_literal

# The event types the funnel counts, matched exactly (case and spaces matter).
COUNTED_TYPES = ("click", "conversion", "qualified", "unqualified")
ID_COLUMNS = ("job_id", "campaign_id", "group_id", "publisher_id")
# Columns of a typed event, whatever its origin.
EVENT_COLUMNS = ["event_time", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]


def is_counted(custom_track="custom_track") -> Column:
    c = F.col(custom_track) if isinstance(custom_track, str) else custom_track
    return c.isin(*COUNTED_TYPES)


def filter_event_type(df: DataFrame, custom_track: str = "custom_track") -> DataFrame:
    """Keep rows of the four counted types only."""
    return df.where(is_counted(custom_track))


def fill_event_defaults(df: DataFrame) -> DataFrame:
    """Missing ids become 0; a click's missing bid becomes 0, other types keep theirs."""
    out = df
    for c in ID_COLUMNS:
        if c in df.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    if "bid" in df.columns:
        bid = F.col("bid")
        out = out.withColumn("bid", F.when(F.col("custom_track") == "click", F.coalesce(bid, F.lit(0).cast(df.schema["bid"].dataType))).otherwise(bid))
    return out


def date_hour_bucket(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Calendar date and hour of day (0-23) of an event time."""
    t = F.col(time_col)
    return df.withColumn("date", F.to_date(t)).withColumn("hour", F.hour(t))


def project_event_fields(tracking: DataFrame) -> DataFrame:
    """The seven tracker columns that travel in a message."""
    return tracking.select("ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id")


def tracking_events(tracking: DataFrame, *extra: str) -> DataFrame:
    """Raw tracker rows as typed events; every row is an event, repeats included."""
    return tracking.select(event_time("ts").alias("event_time"), "job_id", "custom_track",
                           F.col("bid").cast("double").alias("bid"), "campaign_id", "group_id",
                           "publisher_id", *extra)


def decoded_messages(topic: DataFrame, *extra: str) -> DataFrame:
    """Topic messages decoded into typed events, with the message's own columns kept as asked."""
    m = decode_event_json(F.col("value")).alias("m")
    return (topic.select(m, *extra)
            .select(event_time("m.ts").alias("event_time"), "m.job_id", "m.custom_track", "m.bid",
                    "m.campaign_id", "m.group_id", "m.publisher_id", *extra))


def require_job(df: DataFrame) -> DataFrame:
    return df.where(F.col("job_id").isNotNull())


def require_timestamp(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    return df.where(F.col(time_col).isNotNull())


def events_after_mark(df: DataFrame, mark, time_col: str = "event_time") -> DataFrame:
    """Events strictly later than the mark; the rest are the loader's dropped late data."""
    return df.where(F.col(time_col) > time_literal(mark))


def batch_events(events: DataFrame, mark) -> DataFrame:
    """A load batch: parsed time after the mark and a job id."""
    return require_job(events_after_mark(require_timestamp(events), mark))
