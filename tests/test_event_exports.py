"""The CSV copy of events and the billable clicks against plain recomputation over made-up events."""

from __future__ import annotations

import datetime as dt
import random

from adfunnel.operators import invoices


def test_zone_texts(spark):
    meant = {"(UTC-10:00) Hawaii": "-10:00", "-12": "-12:00", "+5:30": "+05:30", "Pacific Standard Time": "America/Los_Angeles", "UTC": "UTC",
             "(UTC) Dublin": "UTC", "(UTC-08:00) Baja California": "America/Tijuana", "+99": "UTC", "": "UTC", None: "UTC"}
    rows = spark.createDataFrame([(text,) for text in meant], "text string").select("text", invoices.zone_id("text").alias("zone")).collect()
    assert {r.text: r.zone for r in rows} == meant
