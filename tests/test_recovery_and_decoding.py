"""Stopped writes, broken messages and dates from skewed clocks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.messages import decode_event_json, is_json_object
from adfunnel.functions.times import event_time
from adfunnel.functions.values import int_text
from adfunnel.operators.models import click_forecast
from adfunnel.operators.sketches import distinct_estimate
from adfunnel.schemas import STORED_FACT_SCHEMA
from adfunnel.session import run_dir


def _facts(spark, rows):
    """``job_id, dates, hours, campaign_id, clicks`` in the store's layout."""
    names = ["job_id", "dates", "hours", "campaign_id", "clicks"]
    plain = spark.createDataFrame(rows, "job_id int, dates string, hours int, campaign_id int, clicks int")
    return plain.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in STORED_FACT_SCHEMA.fields])


@pytest.mark.parametrize("value, good, bid, job_id", [
    # made-up messages, some deliberately broken
    ('{"job_id":1,"bid":2.5}', True, 2.5, 1), ("{}", True, None, None), ('{"job_id":1,"bid":"NaN"}', True, None, 1),
    ("", False, None, None), (None, False, None, None), ("{'job_id':1}", False, None, None),
    ('{"job_id":1} junk', False, None, None), ('{"job_id":1},{"job_id":2}', False, None, None),
    ('{"job_id":1,"bid":NaN}', False, None, None), ('[{"job_id":1}]', False, None, None), ('{"job_id":1', False, None, None)])
def test_only_one_whole_json_object_is_a_message(spark, value, good, bid, job_id):
    row = (spark.createDataFrame([(value,)], "value string")
           .select(is_json_object("value").alias("good"), decode_event_json("value").alias("m")).select("good", "m.bid", "m.job_id").first())
    assert tuple(row) == (good, bid, job_id)


def test_a_line_break_after_a_time_or_number_is_not_ignored(spark):
    row = spark.createDataFrame([("2024-01-01 10:00:00\n", "2024-01-01 10:00:00", "7")], "a string, b string, c string").select(
        event_time("a"), event_time("b"), int_text("c")).first()
    assert row[0] is None and row[1] == dt.datetime(2024, 1, 1, 10) and row[2] == 7


def test_an_empty_visitor_id_is_a_visitor(spark):
    users = spark.createDataFrame([("",), ("x",), (None,)], "uid string")
    assert round(users.agg(distinct_estimate("uid", 14)).first()[0]) == 2


def test_forecast_ignores_future_dates_and_a_partial_day(spark):
    rows = [(1, f"2024-01-{day:02d}", 5, 7, 10) for day in range(1, 11)]
    rows += [(1, "2024-01-11", 5, 7, 1), (1, "2031-05-05", 5, 7, 1), (2, "2024-01-01", 3, 8, 2), (3, "2031-05-05", 3, 9, 1)]
    out = click_forecast(_facts(spark, rows)).collect()
    assert {c: sum(r.campaign_id == c for r in out) for c in (7, 8, 9)} == {7: 24, 8: 24, 9: 24}
    steady = next(r for r in out if r.campaign_id == 7 and r.hours == 5)
    assert steady.forecast_date == dt.date(2024, 1, 11) and abs(steady.forecast_clicks - 10) < 1e-9
