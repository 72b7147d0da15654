"""Loads and publishes that remember what they took: late rows, reruns, and runs stopped before their commit."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from adfunnel.plans import exact_runs
from adfunnel.schemas import TRACKING_SCHEMA
from adfunnel.session import run_dir
from tests.helpers import topic

DAY = dt.datetime(2024, 3, 1, 12)


def click(hour, job=1):
    return (f"2024-03-01 {hour:02d}:00:00", job, "click", 2, 1, 1, 1)


def loads(spark, root):
    return sorted((str(row.load_date), row.hours, row.clicks) for row in exact_runs.read_loads(spark, root).collect())


def stop_before(monkeypatch, name):
    def stop(*args):
        raise KeyboardInterrupt
    monkeypatch.setattr(exact_runs, name, stop)


def insert_key(day: int, n: int) -> str:
    """A time-based UUID inserted on a day of March 2024."""
    ticks = int((dt.datetime(2024, 3, day, 5) - dt.datetime(1582, 10, 15)).total_seconds()) * 10_000_000 + n
    return str(uuid.UUID(fields=(ticks & 0xFFFFFFFF, ticks >> 32 & 0xFFFF, ticks >> 48 & 0xFFF | 0x1000, 0x80, n, 7)))


def tracked(spark, keys, **values):
    names = TRACKING_SCHEMA.fieldNames()
    rows = [dict.fromkeys(names) | {"create_time": key, "job_id": 5, "ts": "2024-02-28T01:00:00Z", "custom_track": "click"} | values
            for key in keys]
    return spark.createDataFrame([tuple(row[name] for name in names) for row in rows], TRACKING_SCHEMA)


def test_second_publish_sends_only_new_rows(spark, monkeypatch):
    root = run_dir(spark, "t")
    first = tracked(spark, [insert_key(1, 1), insert_key(1, 2), insert_key(2, 1), "no uuid"])
    ignored = tracked(spark, [insert_key(2, 9)], job_id=None).union(tracked(spark, [insert_key(2, 8)], ts="n/a"))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        stop_before(patched, "commit")
        exact_runs.publish_unsent(spark, first.union(ignored), root)
    assert exact_runs.publish_unsent(spark, first.union(ignored), root) == 4
    assert exact_runs.publish_unsent(spark, first, root) == 0
    # One row for a date that was published, one of a new date, one of unknown date.
    more = first.union(tracked(spark, [insert_key(1, 3), insert_key(3, 1), "another"]))
    assert exact_runs.publish_unsent(spark, more, root, dates_per_commit=1) == 3
    sent = [str(row.publish_date) for row in exact_runs.read_sent(spark, root).collect()]
    assert sorted(sent) == ["2024-03-01"] * 3 + ["2024-03-02", "2024-03-03", "None", "None"]
