"""The clicks that a publisher may bill, by day in its own time zone."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.times import event_time
from adfunnel.operators.dimensions import broadcast_if_small

REPEAT_HOURS = 24
SERIES = ["uid", "job_id", "publisher_id"]

# Zone names as publishers give them, and the zones with daylight saving that they mean.
NAMED_ZONES = {"SE Asia": "Asia/Bangkok", "Pacific": "America/Los_Angeles", "Alaska": "America/Anchorage", "Baja California": "America/Tijuana"}
# An offset at the start of a zone text, such as "(UTC-10:00) Hawaii" or "-12".
OFFSET_PATTERN = r"^\(?(?:UTC|GMT)?([+-])(\d|0\d|1[0-4])(?::?([0-5]\d))?(?!\d)"


def zone_id(text: str) -> Column:
    """The time zone that a publisher's zone text means; UTC when it names none."""
    zone = F.when(F.col(text).rlike(OFFSET_PATTERN), F.concat(
        F.regexp_extract(text, OFFSET_PATTERN, 1), F.lpad(F.regexp_extract(text, OFFSET_PATTERN, 2), 2, "0"), F.lit(":"),
        F.rpad(F.regexp_extract(text, OFFSET_PATTERN, 3), 2, "0"))).otherwise("UTC")
    for name, meant in NAMED_ZONES.items():
        zone = F.when(F.col(text).contains(name), meant).otherwise(zone)
    return zone


def _bill(repeat_hours: float):
    pause = int(repeat_hours * 3_600_000_000)

    def bill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series, last = None, 0
        for batch in batches:
            billed = []
            for own, t in zip(zip(*(batch[name] for name in SERIES)), batch["t"]):
                billed.append(own != series or t - last >= pause)
                if billed[-1]:
                    series, last = own, t
            yield batch[["publisher_id", "t", "clicks", "spend"]].assign(billed=billed, billable_spend=batch["first_bid"].where(billed, 0))

    return bill


def billable_clicks(tracking: DataFrame, publishers: DataFrame, repeat_hours: float = REPEAT_HOURS) -> DataFrame:
    """Per publisher and local date all clicks, the repeats among them, and the spend with and without repeats.

    A click repeats the visitor's last billable one on the same job and publisher if less than ``repeat_hours`` have
    passed since; clicks without visitor or job are all billable.  Whether a click is billable depends on all before
    it, so a visitor's series is walked in order.  Clicks of one series at one time are merged first: at most one of
    them, that with the least ``create_time``, is billable.  A robot's series thus has as many rows as it has
    different times, however many clicks it made, and the walk keeps one row in memory.
    """
    clicks = (tracking.where((F.col("custom_track") == "click") & F.col("publisher_id").isNotNull())
              .select(*SERIES, "create_time", F.unix_micros(event_time("ts")).alias("t"), F.coalesce("bid", F.lit(0)).cast("long").alias("bid"))
              .where(F.col("t").isNotNull()))
    known = F.col("uid").isNotNull() & F.col("job_id").isNotNull()
    merged = (clicks.where(known).groupBy(*SERIES, "t")
              .agg(F.count("*").alias("clicks"), F.sum("bid").alias("spend"), F.min(F.struct("create_time", "bid")).getField("bid").alias("first_bid"))
              .repartition(*SERIES).sortWithinPartitions(*SERIES, "t"))
    walked = merged.mapInPandas(_bill(repeat_hours), "publisher_id int, t long, clicks long, spend long, billed boolean, billable_spend long")
    counted = walked.select("publisher_id", "t", "clicks", (F.col("clicks") - F.col("billed").cast("int")).alias("repeats"), "spend", "billable_spend")
    unknown = clicks.where(~known).select("publisher_id", "t", F.lit(1).alias("clicks"), F.lit(0).alias("repeats"),
                                          F.col("bid").alias("spend"), F.col("bid").alias("billable_spend"))
    zones = publishers.groupBy(F.col("id").alias("publisher_id")).agg(F.min("time_zone").alias("zone")).select("publisher_id", zone_id("zone").alias("zone"))
    local = F.from_utc_timestamp(F.timestamp_micros("t"), F.coalesce("zone", F.lit("UTC"))).cast("date")
    return (counted.unionByName(unknown).join(broadcast_if_small(zones), "publisher_id", "left")
            .groupBy("publisher_id", local.alias("local_date"))
            .agg(F.sum("clicks").alias("clicks"), F.sum("repeats").alias("repeat_clicks"), F.sum("spend").cast("double").alias("spend"),
                 F.sum("billable_spend").cast("double").alias("billable_spend")))
