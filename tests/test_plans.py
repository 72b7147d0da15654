"""Physical plan checks: no Python in the hot path, pruned scans, one keyed shuffle for the funnel."""

from __future__ import annotations

import contextlib
import io
import os

from adfunnel.functions.times import DEFAULT_MARK
from adfunnel.operators.dimensions import job_dimension
from adfunnel.operators.events import batch_events, tracking_events
from adfunnel.operators.metrics import hourly_funnel
from adfunnel.plans.publishing import tracking_facts
from adfunnel.sources.tables import read_table, read_tracking


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_funnel_is_one_keyed_shuffle_over_a_pruned_scan(spark, root):
    tracking = read_tracking(spark, os.path.join(root, "sf0.001"))
    plan = _plan(hourly_funnel(batch_events(tracking_events(tracking), DEFAULT_MARK)))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("hashpartitioning(job_id") == 1
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<bid:int,campaign_id:int,custom_track:string,group_id:int,job_id:int,"
                       "publisher_id:int,ts:string>"]


def test_materialized_facts_scan_the_events_once(spark, root):
    folder = os.path.join(root, "sf0.001")
    facts = tracking_facts(read_tracking(spark, folder), job_dimension(read_table(spark, folder, "job")),
                           materialize=True)
    plan = _plan(facts)
    assert "tracking.parquet" not in plan
    assert "EvalPython" not in plan


def test_checked_broadcast_falls_back_to_a_shuffle_join(spark, root):
    from adfunnel.operators.dimensions import broadcast_if_small, company_lookup
    folder = os.path.join(root, "sf0.001")
    facts = hourly_funnel(batch_events(tracking_events(read_tracking(spark, folder)), DEFAULT_MARK))
    lookup = company_lookup(job_dimension(read_table(spark, folder, "job")))
    small = _plan(facts.join(broadcast_if_small(lookup), "job_id", "left"))
    assert "BroadcastHashJoin" in small
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = _plan(facts.join(broadcast_if_small(lookup, max_rows=0), "job_id", "left"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large
