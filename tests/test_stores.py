"""Writes that must be safe to repeat: backfill resume, event-store retries, versioned rewrites, exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adfunnel.operators.dimensions import assert_dimensions, job_dimension, require_dimensions
from adfunnel.plans.maintenance import backfill_by_day, read_backfill
from adfunnel.schemas import TRACKING_SCHEMA
from adfunnel.session import run_dir
from adfunnel.sources.tables import read_table, read_tracking
from tests.compare import spark_rows
from tests.helpers import job_table


def test_backfill_resumes_and_grouping_changes_nothing(spark, root):
    folder = os.path.join(root, "sf0.001")
    tracking, dim = read_tracking(spark, folder), job_dimension(read_table(spark, folder, "job"))
    one_by_one = run_dir(spark, "bf1")
    first = backfill_by_day(spark, tracking, dim, one_by_one, max_days=3, dates_per_job=1)
    assert first == sorted(first) and len(first) == 3
    rest = backfill_by_day(spark, tracking, dim, one_by_one, dates_per_job=1)
    assert not set(first) & set(rest) and rest == sorted(rest)
    assert backfill_by_day(spark, tracking, dim, one_by_one) == []
    together = run_dir(spark, "bf2")
    backfill_by_day(spark, tracking, dim, together)
    assert spark_rows(read_backfill(spark, one_by_one)) == spark_rows(read_backfill(spark, together))


def _rows(spark, rows):
    names = TRACKING_SCHEMA.fieldNames()
    out = []
    for ct, job, ts in rows:
        rec = dict.fromkeys(names)
        rec.update(create_time=ct, job_id=job, ts=ts, custom_track="click")
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, TRACKING_SCHEMA)


def test_require_dimensions_raises_on_empty_key_set(spark, root):
    publishers = read_table(spark, os.path.join(root, "sf0.001"), "master_publisher")
    jobs = job_table(spark, [(1, "5", "N/A", "")])
    with pytest.raises(ValueError, match="campaign, group"):
        assert_dimensions(require_dimensions(jobs, publishers))


def test_backfill_reruns_chosen_dates_and_restages_changed_input(spark, root):
    folder = os.path.join(root, "sf0.001")
    tracking, dim = read_tracking(spark, folder), job_dimension(read_table(spark, folder, "job"))
    target = run_dir(spark, "bf")
    loaded = backfill_by_day(spark, tracking, dim, target)
    before = spark_rows(read_backfill(spark, target))
    again = backfill_by_day(spark, tracking, dim, target, dates=[loaded[0], loaded[-1]])
    assert again == [loaded[0], loaded[-1]]
    assert spark_rows(read_backfill(spark, target)) == before
    # A smaller raw table is a different input: it is staged afresh, and a re-run date takes its rows from it.
    first_day = loaded[0]
    fewer = tracking.where(~(F.col("ts").startswith(first_day) & (F.col("custom_track") == "click")))
    backfill_by_day(spark, fewer, dim, target, dates=[first_day])
    fresh = run_dir(spark, "bf-fresh")
    backfill_by_day(spark, fewer, dim, fresh, dates=[first_day])
    day = F.col("dates") == first_day
    assert spark_rows(read_backfill(spark, target).where(day)) == spark_rows(read_backfill(spark, fresh))
    assert spark_rows(read_backfill(spark, target).where(~day)) == \
        [r for r in before if r[1] != first_day]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_payload_repeats_same_with_or_without_the_hash_filter(spark, root, dataset):
    from adfunnel.operators.event_reports import payload_repeats
    tracking = read_tracking(spark, os.path.join(root, dataset))
    assert payload_repeats(tracking).first()["rows"] == payload_repeats(tracking, max_candidates=-1).first()["rows"]
    # Made-up repeats: three rows sent again under new keys, one of them twice.
    picked = tracking.orderBy("create_time").limit(3)
    again = picked.withColumn("create_time", F.concat("create_time", F.lit("-again")))
    twice = picked.limit(1).withColumn("create_time", F.concat("create_time", F.lit("-twice")))
    grown = tracking.unionByName(again).unionByName(twice)
    base = payload_repeats(tracking, max_candidates=-1).first()["rows"]
    assert payload_repeats(grown).first()["rows"] == payload_repeats(grown, max_candidates=-1).first()["rows"] == base + 4


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_republished_report_same_with_or_without_the_hash_filter(spark, root, dataset):
    from adfunnel.operators.topic_reports import republished_message_report
    from adfunnel.sources.topic import read_topic
    topic = read_topic(spark, os.path.join(root, dataset, "topic_messages.parquet"))
    filtered = republished_message_report(topic)
    assert filtered.count() > 0
    assert spark_rows(filtered) == spark_rows(republished_message_report(topic, max_candidates=-1))


def test_stored_duplicates_same_with_or_without_the_hash_filter(spark, root):
    from adfunnel.operators.fact_reports import stored_fact_duplicates
    facts = read_table(spark, os.path.join(root, "odd"), "hourly_facts")
    filtered = stored_fact_duplicates(facts)
    assert filtered.count() > 0
    assert spark_rows(filtered) == spark_rows(stored_fact_duplicates(facts, max_candidates=-1))


def test_rerun_of_a_day_takes_corrected_events(spark):
    dim, target = job_dimension(job_table(spark, [])), run_dir(spark, "t")
    events = _rows(spark, [("a", 1, "2024-03-01 05:00:00"), ("b", 1, "2024-03-02 05:00:00")]).fillna({"bid": 5})
    assert backfill_by_day(spark, events, dim, target) == ["2024-03-01", "2024-03-02"]
    corrected = events.where("create_time = 'a'").withColumn("bid", F.lit(9))
    assert backfill_by_day(spark, corrected, dim, target, dates=["2024-03-01", "2024-03-02"]) == ["2024-03-01"]
    assert [(r.dates, r.spend_hour) for r in read_backfill(spark, target).collect()] == [("2024-03-01", 9.0)]
