"""Reports over the event topic: offsets, arrival lag, late and rejected messages, republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.messages import is_json_object
from adfunnel.functions.times import date_text, time_literal
from adfunnel.operators.dimensions import BROADCAST_MAX_ROWS, company_lookup
from adfunnel.operators.events import decoded_messages, is_counted
from adfunnel.operators.metrics import hourly_funnel
from adfunnel.operators.repeats import rows_with_repeated_hash


def topic_offset_summary(topic: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset and arrival ranges, gaps, null keys and empty values."""
    agg = topic.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"), F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull() | (F.length("value") == 0)).alias("empty_values"))
    gaps = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return agg.select("topic", "partition", "messages", "first_offset", "last_offset", gaps.alias("gaps"),
                      "first_arrival", "last_arrival", "null_keys", "empty_values")


def _lag_seconds(arrival="timestamp", event="event_time"):
    """Arrival minus event time in fractional seconds."""
    return (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))) / F.lit(1_000_000.0)


def arrival_lag_profile(topic: DataFrame) -> DataFrame:
    """Message counts and greatest lag per event date and lag band."""
    ev = decoded_messages(topic, "timestamp").where(F.col("event_time").isNotNull()) \
        .withColumn("lag", _lag_seconds())
    lag = F.col("lag")
    band = (F.when(lag < 0, "negative").when(lag < 60, "under_1m").when(lag < 3600, "under_1h")
            .when(lag < 86400, "under_1d").otherwise("over_1d"))
    return ev.groupBy(date_text("event_time").alias("dates"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag_s"))


def late_events(topic: DataFrame, mark) -> DataFrame:
    """Messages that a load after ``mark`` leaves out because their time is not after it, as stored and decoded."""
    events = decoded_messages(topic, "key", "value", "partition", "offset", "timestamp")
    return events.where(F.col("event_time").isNotNull() & F.col("job_id").isNotNull() & (F.col("event_time") <= time_literal(mark)))


def late_event_report(late: DataFrame) -> DataFrame:
    """Late messages per event date, with the longest whole seconds from event to arrival."""
    lag_us = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))
    return late.groupBy(date_text("event_time").alias("dates")).agg(
        F.count(F.lit(1)).alias("late_messages"), F.count_if(is_counted()).alias("late_counted"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_arrival_lag_s"))


def republished_message_report(topic: DataFrame, max_candidates: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Groups of messages with byte-identical key and value sent more than once; exact.

    Messages whose key-and-value hash is unique are skipped when that pays
    off (see :mod:`adfunnel.operators.repeats`); the rest are grouped on the
    bytes themselves.
    """
    digest = F.xxhash64(F.coalesce(F.col("key"), F.lit(b"")), F.col("key").isNull(),
                        F.coalesce(F.col("value"), F.lit(b"")), F.col("value").isNull())
    messages = rows_with_repeated_hash(topic, digest, max_candidates)
    first = F.min(F.struct("timestamp", "partition", "offset"))
    groups = messages.groupBy("key", "value").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"),
                                                  F.max("timestamp").alias("last_timestamp"))
    return groups.where(F.col("copies") > 1).select(
        F.col("first.partition").alias("partition"), F.col("first.offset").alias("first_offset"),
        "copies", "last_timestamp")


def rejection_reason(mark=None):
    """The first check a decoded message fails, or null when the load would count it.

    Expects ``value``, ``event_time``, ``job_id`` and ``custom_track``.  With
    ``mark`` None the time-mark check is skipped (streams track offsets instead).
    """
    reason = (F.when(~is_json_object("value"), "undecodable")
              .when(F.col("event_time").isNull(), "bad_time")
              .when(F.col("job_id").isNull(), "no_job"))
    if mark is not None:
        reason = reason.when(F.col("event_time") <= time_literal(mark), "not_after_mark")
    return reason.when(~F.coalesce(is_counted(), F.lit(False)), "uncounted_type")


def quarantine_bad_messages(topic: DataFrame, mark=None) -> DataFrame:
    """Every message the load would not count, with the first reason it fails."""
    ev = decoded_messages(topic, "partition", "offset", "value")
    return ev.select("partition", "offset", rejection_reason(mark).alias("reason")).where(F.col("reason").isNotNull())


def load_control_totals(batch: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per event date of one load batch: events of any type, fact keys, type counts, spend, company-0 keys."""
    funnel = hourly_funnel(batch)
    per_key = funnel.join(company_lookup(dimension).withColumnRenamed("company_id", "company"), "job_id", "left")
    counted = F.col("counted") > 0
    per_date = per_key.groupBy("date").agg(
        F.sum("events").alias("batch_events"), F.count_if(counted).alias("fact_rows"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversion"), F.sum("qualified").alias("qualified"),
        F.sum("unqualified").alias("disqualified"), F.sum("spend_hour").alias("spend"),
        F.count_if(counted & F.col("company").isNull()).alias("company_zero"))
    return per_date.where(F.col("fact_rows") > 0).select(date_text("date").alias("dates"), "batch_events", "fact_rows", "clicks", "conversion",
                      "qualified", "disqualified", "spend", "company_zero")
