"""Properties of the hourly funnel: the per-type merge equals the single pass, counts add up,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.times import DEFAULT_MARK
from adfunnel.operators import metrics as M
from adfunnel.operators.events import batch_events, is_counted, tracking_events
from adfunnel.sources.tables import read_tracking
from tests.compare import spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def batch(spark, root, request):
    return batch_events(tracking_events(read_tracking(spark, os.path.join(root, request.param))), DEFAULT_MARK)


def test_merged_type_frames_equal_single_pass(batch):
    frames = [M.hourly_clicks(batch)] + [M.hourly_type_count(batch, t, m) for t, m in M.TYPE_MEASURES.items()]
    merged = M.merge_metric_frames(frames)
    single = M.hourly_funnel(batch).where(F.col("counted") > 0).select(
        *M.KEYS,
        F.when(F.col("clicks") > 0, F.col("spend_hour") / F.col("clicks")).alias("bid_set"),
        F.when(F.col("clicks") > 0, F.col("clicks")).alias("clicks"),
        F.when(F.col("clicks") > 0, F.col("spend_hour")).alias("spend_hour"),
        *[F.when(F.col(c) > 0, F.col(c)).alias(c) for c in ("conversions", "qualified", "unqualified")])
    assert spark_rows(merged) == spark_rows(single.select(merged.columns))


def test_counts_add_up_to_counted_events(batch):
    funnel = M.hourly_funnel(batch).agg(*[F.sum(c).alias(c) for c in ("clicks", "conversions", "qualified", "unqualified")]).first()
    assert sum(funnel) == batch.where(is_counted()).count()


def test_partitioning_does_not_change_the_result(batch):
    base = spark_rows(M.hourly_funnel(batch))
    assert spark_rows(M.hourly_funnel(batch.repartition(7, "custom_track"))) == base
    assert spark_rows(M.hourly_funnel(batch.repartition(1))) == base
