"""The two time readers on edge values, and the writer's round-trip law."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.times import event_time, format_event_time, iso_time
from adfunnel.sources.tables import read_tracking

T = dt.datetime
CASES = [
    # text, strict loader read, ISO read
    ("2024-01-01 10:00:00", T(2024, 1, 1, 10), T(2024, 1, 1, 10)),
    ("2024-01-01 10:00:00.1", T(2024, 1, 1, 10, 0, 0, 100000), T(2024, 1, 1, 10, 0, 0, 100000)),
    ("2024-01-01 10:00:00.25", T(2024, 1, 1, 10, 0, 0, 250000), T(2024, 1, 1, 10, 0, 0, 250000)),
    ("2024-01-01 10:00:00.123", T(2024, 1, 1, 10, 0, 0, 123000), T(2024, 1, 1, 10, 0, 0, 123000)),
    ("2024-01-01 10:00:00.123456", None, T(2024, 1, 1, 10, 0, 0, 123456)),
    ("2024-01-01T10:00:00", None, T(2024, 1, 1, 10)),
    ("2024-01-01T10:00:00Z", None, T(2024, 1, 1, 10)),
    ("2024-01-01T10:00:00+07:00", None, T(2024, 1, 1, 3)),
    ("2024-01-01", None, T(2024, 1, 1)),
    (" 2024-01-01 10:00:00", None, T(2024, 1, 1, 10)),
    ("2024-02-30 10:00:00", None, None),
    ("0000-00-00 00:00:00", None, None),
    ("2024-01-01 24:00:00", None, None),
    ("2024", None, None),
    ("n/a", None, None),
    ("", None, None),
    (None, None, None),
]


def test_edge_values(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "ts string")
    got = df.select("ts", event_time("ts").alias("strict"), iso_time("ts").alias("iso")).collect()
    assert [(r.ts, r.strict, r.iso) for r in got] == CASES


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_written_time_reads_back_cut_to_milliseconds(spark, root, dataset):
    t = iso_time("ts")
    rows = read_tracking(spark, os.path.join(root, dataset)).where(t.isNotNull()).select(t.alias("t"))
    back = rows.select("t", event_time(format_event_time("t")).alias("back"))
    assert back.where(~(F.col("back") == F.date_trunc("millisecond", "t"))).count() == 0
    assert back.where(F.col("back").isNull()).count() == 0
