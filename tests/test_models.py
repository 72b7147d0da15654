"""Forecast, propensity and anomaly models on made-up data with a known answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adfunnel.operators.fact_reports import campaign_hourly_series_filled
from adfunnel.operators.models import click_forecast, conversion_propensity, publisher_click_anomalies
from adfunnel.schemas import STORED_FACT_SCHEMA, TRACKING_SCHEMA
from tests.helpers import job_table


def _facts(spark, rows):
    out = [(i, job, d, h, 0, 0, 0, 0, 0, camp, 0, 0.0, clicks, float(clicks), "Cassandra", dt.datetime(2024, 1, 1))
           for i, (job, d, h, camp, clicks) in enumerate(rows)]
    return spark.createDataFrame(out, STORED_FACT_SCHEMA)


def test_forecast_repeats_a_steady_daily_shape(spark):
    # Made up: campaign 7 gets 10 clicks at 05:00 and 2 at 18:00 every day for ten days.
    rows = []
    for day in range(1, 11):
        d = f"2024-01-{day:02d}"
        rows += [(1, d, 5, 7, 10), (1, d, 18, 7, 2)]
    out = {r.hours: r for r in click_forecast(_facts(spark, rows)).collect()}
    assert len(out) == 24
    assert abs(out[5].forecast_clicks - 10) < 1e-9 and abs(out[18].forecast_clicks - 2) < 1e-9
    assert out[0].forecast_clicks == 0.0 and out[5].forecast_date == dt.date(2024, 1, 11)


def test_forecast_follows_quiet_days_after_a_promotion_and_a_lasting_fall(spark):
    # Made up: 33 days of clicks, the last of them unfinished, and one click dated in the future.
    promotions = [20_000 if day in (5, 12, 19) else 1000 for day in range(32)] + [100]
    fall = [1000] * 25 + [200] * 7 + [20]
    for clicks, usual in ((promotions, 1000), (fall, 200)):
        rows = [(1, str(dt.date(2024, 1, 1) + dt.timedelta(day)), 5, 7 if day < 25 else 8, n) for day, n in enumerate(clicks)]
        out = {(r.campaign_id, r.hours): r for r in click_forecast(_facts(spark, [*rows, (1, "2031-05-05", 5, 7, 1)])).collect()}
        assert out[8, 5].forecast_date == dt.date(2024, 2, 2)
        assert 0.9 * usual < out[8, 5].forecast_clicks <= usual


def _events(spark, rows):
    names = TRACKING_SCHEMA.fieldNames()
    out = []
    for i, (job, kind, pub, camp, ts, bid, *visitor) in enumerate(rows):
        rec = dict.fromkeys(names)
        rec.update(create_time=f"e{i}", job_id=job, custom_track=kind, publisher_id=pub, campaign_id=camp, ts=ts,
                   bid=bid, uid=visitor[0] if visitor else None)
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, TRACKING_SCHEMA)


def test_propensity_beats_the_global_rate_on_held_out_events(spark):
    # Made up: job 1's clicks convert half the time, job 2's never.
    rows = []
    for i in range(400):
        job = 1 + i % 2
        rows.append((job, "click", 1, 1, "2024-01-01 10:00:00", 1, str(i // 4)))
        if job == 1 and i % 4 == 0:
            rows.append((job, "conversion", 1, 1, "2024-01-01 10:00:00", 0, str(i // 4)))
    events = _events(spark, rows)
    train = events.where(F.col("uid").cast("int") % 2 == 0)
    test = events.where(F.col("uid").cast("int") % 2 == 1)
    model = {r.job_id: r.propensity for r in conversion_propensity(train, job_table(spark, [(1, "3", "1", "1")])).collect()}
    held = {r.job_id: (r.clicks, r.outcomes) for r in conversion_propensity(test, job_table(spark, [])).collect()}
    base = sum(o for _, o in held.values()) / sum(c for c, _ in held.values())

    def sq_error(p_of):
        return sum((o / c - p_of(j)) ** 2 * c for j, (c, o) in held.items())

    assert model[1] > 0.3 > 0.1 > model[2]
    assert sq_error(lambda j: model[j]) < sq_error(lambda j: base)


def test_anomalies_flag_a_burst_hour(spark):
    # Made up: publisher 3 clicks 5 times an hour for two days, then 80 times in one hour.
    rows = []
    start = dt.datetime(2024, 1, 1)
    for h in range(48):
        t = (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")
        rows += [(1, "click", 3, 1, t, 1)] * (5 + h % 2)
    burst = (start + dt.timedelta(hours=50)).strftime("%Y-%m-%d %H:%M:%S")
    rows += [(1, "click", 3, 1, burst, 1)] * 80
    publishers = spark.createDataFrame([(3, "Made-up board")], "id bigint, publisher_name string")
    flagged = publisher_click_anomalies(_events(spark, rows), publishers).collect()
    assert [(r.publisher_id, r.event_hour, r.reason) for r in flagged] == [(3, start + dt.timedelta(hours=50), "clicks")]


def test_anomalies_compare_a_new_publisher_with_all_others(spark):
    # Made up: publisher 3 clicks 5 times an hour for two days; publisher 9 starts with 90 clicks in its first hour.
    rows = []
    for h in range(48):
        t = (dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")
        rows += [(1, "click", 3, 1, t, 1)] * 5
    rows += [(1, "click", 9, 1, "2024-01-02 10:00:00", 1)] * 90 + [(1, "click", 8, 1, "2024-01-02 10:00:00", 1)] * 6
    publishers = spark.createDataFrame([(9, "Made-up board")], "id bigint, publisher_name string")
    flagged = publisher_click_anomalies(_events(spark, rows), publishers).collect()
    assert [(r.publisher_id, r.reason) for r in flagged] == [(9, "clicks")]


def test_series_of_a_campaign_with_a_far_future_fact(spark):
    # Made up: one fact today and one at the end of the year 9999.
    series = campaign_hourly_series_filled(_facts(spark, [(1, "2024-12-31", 22, 7, 4), (1, "9999-12-31", 23, 7, 2)]))
    total = series.agg(F.count("*").alias("n"), F.countDistinct(F.year("hour_start")).alias("years"), F.sum("clicks").alias("clicks"),
                       F.count_if("has_rows").alias("stored"), F.max("hour_start").cast("string").alias("last")).first()
    hours = int((dt.datetime(9999, 12, 31, 23) - dt.datetime(2024, 12, 31, 22)).total_seconds()) // 3600 + 1
    assert tuple(total) == (hours, 7976, 6, 2, "9999-12-31 23:00:00")


def test_propensity_credits_a_result_to_the_hour_of_its_click(spark):
    # Made up: every second click at 10:50 leads to a conversion at 11:05, and one visitor converts without a click.
    rows = [(1, "click", 1, 1, "2024-01-01 10:50:00", 1, str(i)) for i in range(50)]
    rows += [(1, "conversion", 9, 9, "2024-01-01 11:05:00", 0, str(i)) for i in range(0, 50, 2)] * 2
    rows += [(1, "conversion", 1, 1, "2024-01-01 11:05:00", 0, "new")]
    out = conversion_propensity(_events(spark, rows), job_table(spark, [])).collect()
    assert [(r.publisher_id, r.hour, r.clicks, r.outcomes) for r in out] == [(1, 10, 50, 25)] and abs(out[0].propensity - 0.5) < 1e-9
