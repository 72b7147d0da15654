"""Hourly funnel measures per job, date, hour, publisher, campaign and ad group.

The funnel is one conditional aggregate over a single scan: one keyed shuffle
with map-side partial aggregation, instead of one aggregate per event type
joined back together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.events import is_counted

KEYS = ["job_id", "date", "hour", "publisher_id", "campaign_id", "group_id"]
TYPE_MEASURES = {"conversion": "conversions", "qualified": "qualified", "unqualified": "unqualified"}


def keyed(events: DataFrame, time_col: str = "event_time", extra: tuple[str, ...] = ()) -> DataFrame:
    """Grouping key of each event; null ids read as 0 so null and 0 share a group."""
    t = F.col(time_col)
    return events.select(*extra,
        F.coalesce(F.col("job_id"), F.lit(0)).alias("job_id"), F.to_date(t).alias("date"),
        F.hour(t).alias("hour"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("publisher_id", "campaign_id", "group_id")],
        "custom_track", "bid", t.alias("event_time"))


def hourly_clicks(events: DataFrame) -> DataFrame:
    """Clicks, bid total and mean bid per key; a missing bid is 0 and stays in the mean."""
    bid = F.coalesce(F.col("bid").cast("double"), F.lit(0.0))
    return (keyed(events).where(F.col("custom_track") == "click").groupBy(*KEYS)
            .agg(F.avg(bid).alias("bid_set"), F.count(F.lit(1)).alias("clicks"), F.sum(bid).alias("spend_hour")))


def hourly_type_count(events: DataFrame, event_type: str, measure: str) -> DataFrame:
    """Row count of one event type per key."""
    return (keyed(events).where(F.col("custom_track") == event_type).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias(measure)))


def merge_metric_frames(frames: list[DataFrame], keys: list[str] = KEYS) -> DataFrame:
    """Full-outer merge of per-type frames that are each unique on ``keys``.

    Expressed as a union and one aggregate rather than chained outer joins:
    one shuffle on the key, and a key present in any frame survives with null
    for the measures of frames that lack it.
    """
    measures: list[str] = []
    for f in frames:
        measures += [c for c in f.columns if c not in keys and c not in measures]
    aligned = [f.select(*keys, *[(F.col(m) if m in f.columns else F.lit(None)).alias(m) for m in measures])
               for f in frames]
    # Give each measure its type from the frame that carries it.
    types = {m: next(f.schema[m].dataType for f in frames if m in f.columns) for m in measures}
    aligned = [a.select(*keys, *[F.col(m).cast(types[m]).alias(m) for m in measures]) for a in aligned]
    union = reduce(DataFrame.unionByName, aligned)
    return union.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def hourly_funnel(events: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """All funnel measures per key in one pass over a batch of any event types.

    Rows of uncounted types stay in the scan so that ``last_time`` (the latest
    event time of the key's rows) covers the whole batch; ``counted`` says
    whether the key has any counted event.  Measures of absent types are 0.
    """
    ct = F.col("custom_track")
    bid = F.coalesce(F.col("bid").cast("double"), F.lit(0.0))
    return (keyed(events, extra=extra_keys).groupBy(*extra_keys, *KEYS).agg(
        F.count_if(ct == "click").alias("clicks"),
        F.coalesce(F.sum(F.when(ct == "click", bid)), F.lit(0.0)).alias("spend_hour"),
        F.count_if(ct == "conversion").alias("conversions"),
        F.count_if(ct == "qualified").alias("qualified"),
        F.count_if(ct == "unqualified").alias("unqualified"),
        F.count_if(is_counted(ct)).alias("counted"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.when(is_counted(ct), F.col("event_time"))).alias("last_counted_time"),
        F.max("event_time").alias("last_time")))


def stamp_batch_time(funnel: DataFrame, out: str = "updated_at") -> DataFrame:
    """Counted keys only, each stamped with the latest event time of the whole batch.

    The batch time is a scalar subquery over the grouped funnel: computed
    once and attached to every row as a value.  Give it a checkpointed
    funnel to keep the raw events to one scan; otherwise the optimizer plans
    the one-row aggregate as its own, narrower pass over the events.
    """
    stamp = funnel.agg(F.max("last_time")).scalar()
    counted = funnel.where(F.col("counted") > 0).drop("last_time", "counted", "events", "last_counted_time")
    return counted.withColumn(out, stamp)
