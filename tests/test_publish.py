"""Publishing: decoding a message gives back the tracker row's fields exactly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.messages import decode_event_json
from adfunnel.functions.times import iso_time
from adfunnel.plans.publishing import event_messages, publish_to_topic
from adfunnel.session import run_dir
from adfunnel.sources.tables import read_tracking
from adfunnel.sources.topic import read_written_topic

FIELDS = ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("keep_nulls", [False, True])
def test_round_trip(spark, root, dataset, keep_nulls):
    tracking = read_tracking(spark, os.path.join(root, dataset))
    sent = event_messages(tracking, keep_nulls=keep_nulls)
    decoded = sent.select("key", decode_event_json("value").alias("m")).select("key", "m.*")
    expected = (tracking.where((iso_time("ts") > F.lit("1998-01-01").cast("timestamp")) & F.col("job_id").isNotNull())
                .select(F.col("job_id").cast("string").alias("key"), "ts", "job_id", "custom_track",
                        F.coalesce(F.col("bid").cast("double"), F.lit(0.0)).alias("bid"), "campaign_id", "group_id",
                        "publisher_id", F.lit("cassandra").alias("source")))
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0


def test_null_fields_left_out_or_spelled(spark):
    # Made-up tracker row with missing ids and a non-ASCII event type.
    rows = spark.createDataFrame([("2024-01-01 10:00:00", 5, "clíck", None, None, 3, None)],
                                 "ts string, job_id int, custom_track string, bid int, campaign_id int, "
                                 "group_id int, publisher_id int")
    omitted = event_messages(rows).first()
    spelled = event_messages(rows, keep_nulls=True).first()
    assert omitted.key == "5"
    assert omitted.value == '{"ts":"2024-01-01 10:00:00","job_id":5,"custom_track":"clíck","bid":0.0,"group_id":3,"source":"cassandra"}'
    assert spelled.value == ('{"ts":"2024-01-01 10:00:00","job_id":5,"custom_track":"clíck","bid":0.0,'
                             '"campaign_id":null,"group_id":3,"publisher_id":null,"source":"cassandra"}')


def test_not_fresh_publishes_nothing(spark, root):
    tracking = read_tracking(spark, os.path.join(root, "sf0.001"))
    topic = run_dir(spark, "topic")
    assert publish_to_topic(tracking, topic, mark="2999-01-01 00:00:00") == 0
    n = publish_to_topic(tracking, topic)
    assert n == read_written_topic(spark, topic).count() > 0


def test_step_jobs_for_topic_and_count(spark, root):
    from adfunnel.plans import operator_steps as OS
    folder = os.path.join(root, "odd")
    expected = event_messages(read_tracking(spark, folder)).count()
    counts = OS.published_count(spark, folder).first()
    assert counts.sent == counts.stored == expected
    written = OS.topic_write(spark, folder)
    assert written.count() == expected and {r.topic for r in written.select("topic").distinct().collect()} == {"cassandra-events"}
    values = OS.encode_event_json(spark, folder)
    assert values.count() == read_tracking(spark, folder).count()
    decoded = values.select(decode_event_json("value").alias("m")).where(F.col("m.source") != "cassandra")
    assert decoded.count() == 0
    assert OS.topic_read(spark, folder).count() == spark.read.parquet(os.path.join(folder, "topic_messages.parquet")).count()


def test_fresh_source_without_jobs_writes_nothing(spark):
    # Made-up tracker rows: readable times but no job ids.
    rows = spark.createDataFrame([("2024-01-01 10:00:00", None, "click", 1, 1, 1, 1)] * 3,
                                 "ts string, job_id int, custom_track string, bid int, campaign_id int, "
                                 "group_id int, publisher_id int")
    topic = run_dir(spark, "topic")
    assert publish_to_topic(rows, topic) == 0
    assert not os.path.exists(topic)
