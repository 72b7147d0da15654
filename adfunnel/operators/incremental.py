"""High-water marks and freshness checks for repeated batch loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.times import DEFAULT_MARK, iso_time, time_literal


def high_water_mark(store: DataFrame, default: str | None = DEFAULT_MARK) -> DataFrame:
    """One row: the greatest stored ``updated_at``, or the default when the store is empty."""
    latest = F.max("updated_at")
    if default is not None:
        latest = F.coalesce(latest, time_literal(default))
    return store.agg(latest.alias("mark"))


def read_mark(store: DataFrame, default: str | None = DEFAULT_MARK) -> dt.datetime | None:
    """The mark as a driver-side scalar (a one-row aggregate)."""
    return high_water_mark(store, default).first()["mark"]


def source_latest_time(tracking: DataFrame, ts: str = "ts") -> DataFrame:
    """One row: the greatest readable ISO time of the raw table; junk text is ignored, not compared."""
    return tracking.agg(F.max(iso_time(ts)).alias("latest_time"))


def is_fresh(tracking: DataFrame, mark=DEFAULT_MARK, ts: str = "ts") -> bool:
    """Whether the raw table holds any readable time after the mark; an empty table is not fresh."""
    row = tracking.agg(F.max(iso_time(ts) > time_literal(mark)).alias("fresh")).first()
    return bool(row["fresh"])
