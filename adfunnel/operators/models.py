"""Forecasting, propensity scoring and anomaly flags, all as keyed aggregates.

Each model is fit by grouping: the statistics a model needs per key
(counts, weighted sums, medians) come from one or two partial-aggregated
shuffles, and scoring is a join of those statistics back to the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.values import int_text
from adfunnel.operators.dimensions import broadcast_if_small
from adfunnel.operators.event_reports import timed_events
from adfunnel.operators.fact_reports import valid_fact_date
from adfunnel.operators.facts import normalize_stored_facts
from adfunnel.operators.visitors import last_click_attribution


def last_full_day(daily: DataFrame) -> DataFrame:
    """One row with the last date of ``daily`` (``date, clicks``) that holds a whole day of real traffic.

    A day counts with half the clicks of a quiet day (one up to which a tenth of all clicks fall).  So does one with
    half the clicks usual in the three dates before it, if no gap of over three days parts it from a day that counts;
    traffic that fell and stays low is thus followed, while an unfinished last day and stray future dates are not.
    """
    days = daily.where("clicks > 0")
    quiet = days.agg(F.percentile("clicks", 0.1, F.col("clicks"))).scalar()
    by_date = Window.orderBy("date")  # one row per date
    days = (days.withColumn("usual_size", F.col("clicks") >= 0.5 * quiet)
            .withColumn("gap", F.coalesce(F.datediff("date", F.lag("date").over(by_date)) > 3, F.lit(False)))
            .withColumn("run", F.sum(F.col("gap").cast("int")).over(by_date)))
    in_run = Window.partitionBy("run").orderBy("date")
    before = F.array_sort(F.collect_list("clicks").over(in_run.rowsBetween(-3, -1)))
    days = (days.withColumn("before", F.get(before, F.floor(F.size(before) / 2).cast("int")))
            .withColumn("joined", F.max("usual_size").over(in_run)))
    full = F.col("usual_size") | (F.col("joined") & (F.col("clicks") >= 0.5 * F.col("before")))
    return days.agg(F.max(F.when(full, F.col("date"))).alias("date"))


def click_forecast(facts: DataFrame, decay: float = 0.7) -> DataFrame:
    """Next day's clicks and spend per campaign and hour of day.

    The forecast for an hour is an exponentially weighted mean of the same
    hour over all days up to the last full one (weight ``decay**age``, age 0
    that day); a day without rows for that hour counts as 0.  Neither a partly
    loaded day nor a few events dated in the future move the forecast.  Every
    campaign of the store gets 24 rows.
    """
    hourly = (normalize_stored_facts(facts).select("campaign_id", valid_fact_date().alias("date"), "hours",
                                                   "clicks", "spend_hour")
              .where(F.col("date").isNotNull() & F.col("hours").between(0, 23))
              .groupBy("campaign_id", "date", "hours").agg(F.sum("clicks").alias("clicks"),
                                                           F.sum("spend_hour").alias("spend")))
    daily = hourly.groupBy("date").agg(F.sum("clicks").alias("clicks"))
    last_date = F.coalesce(last_full_day(daily).scalar(), daily.agg(F.max("date")).scalar())
    dated = hourly.withColumn("last_date", last_date)
    days = F.datediff("last_date", hourly.agg(F.min("date")).scalar()) + 1
    recent = (dated.withColumn("age", F.datediff("last_date", "date")).where(F.col("age") >= 0)
              .withColumn("w", F.pow(F.lit(decay), F.col("age")) * (1 - decay) / (1 - F.pow(F.lit(decay), days))))
    stats = recent.groupBy("campaign_id", "hours", "last_date").agg(
        F.sum(F.col("w") * F.col("clicks")).alias("forecast_clicks"),
        F.sum(F.col("w") * F.col("spend")).alias("forecast_spend"),
        F.count(F.lit(1)).alias("days_with_rows"))
    campaigns = dated.select("campaign_id", "last_date").distinct()
    grid = campaigns.select("campaign_id", "last_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hours"))
    out = grid.join(stats, ["campaign_id", "last_date", "hours"], "left")
    return out.select(F.col("campaign_id").cast("int"), F.date_add("last_date", 1).alias("forecast_date"),
                      F.col("hours").cast("int"),
                      F.coalesce("forecast_clicks", F.lit(0.0)).alias("forecast_clicks"),
                      F.coalesce("forecast_spend", F.lit(0.0)).alias("forecast_spend"),
                      F.coalesce("days_with_rows", F.lit(0)).cast("int").alias("days_with_rows"))


def conversion_propensity(tracking: DataFrame, job: DataFrame, prior_strength: float = 20.0) -> DataFrame:
    """Chance that a click on a job, publisher, campaign and hour of day leads to a conversion or qualified application.

    Each result is credited to its visitor's last click on the job, under that click's publisher, campaign and hour; a
    click with several results counts once.  A key's rate is shrunk towards its campaign's rate, and a campaign's
    towards the global rate, by ``prior_strength`` pseudo-clicks (empirical Bayes).
    """
    clicks = timed_events(tracking, "job_id", "custom_track", "publisher_id", "campaign_id").where("custom_track = 'click'")
    led_on = (last_click_attribution(tracking).where(F.col("custom_track").isin("conversion", "qualified") & F.col("click_time").isNotNull())
              .groupBy("click_create_time").agg(*[F.first(c).alias(c) for c in ("job_id", "click_time", "click_publisher_id", "click_campaign_id")]))
    both = clicks.select("job_id", "publisher_id", "campaign_id", "event_time", F.lit(0).alias("outcome")).unionAll(
        led_on.select("job_id", "click_publisher_id", "click_campaign_id", "click_time", F.lit(1)))
    per_key = both.groupBy("job_id", F.coalesce("publisher_id", F.lit(0)).alias("publisher_id"),
                           F.coalesce("campaign_id", F.lit(0)).alias("campaign_id"), F.hour("event_time").alias("hour")).agg(
        F.count_if(F.col("outcome") == 0).alias("clicks"), F.sum("outcome").alias("outcomes"))
    per_campaign = per_key.groupBy("campaign_id").agg(F.sum("clicks").alias("c_clicks"),
                                                      F.sum("outcomes").alias("c_outcomes"))
    overall = per_campaign.agg(F.sum("c_outcomes") / F.greatest(F.sum("c_clicks"), F.lit(1))).scalar()
    m = F.lit(prior_strength)
    campaign_rate = (per_campaign.withColumn("g_rate", overall)
                     .select("campaign_id", ((F.col("c_outcomes") + m * F.col("g_rate")) / (F.col("c_clicks") + m))
                             .alias("campaign_rate")))
    scored = per_key.join(campaign_rate, "campaign_id", "left")
    rate = (F.col("outcomes") + m * F.col("campaign_rate")) / (F.col("clicks") + m)
    companies = broadcast_if_small(
        job.select(F.col("id").try_cast("int").alias("job_id"), int_text("company_id").alias("company_id")))
    scored = scored.join(companies, "job_id", "left")
    return scored.select(F.col("job_id").cast("int"), F.col("publisher_id").cast("int"),
                         F.col("campaign_id").cast("int"), F.col("hour").cast("int"),
                         F.coalesce("company_id", F.lit(0)).cast("int").alias("company_id"), "clicks", "outcomes",
                         rate.alias("propensity"))


def publisher_click_anomalies(tracking: DataFrame, master_publisher: DataFrame, threshold: float = 3.5,
                              min_hours: int = 24) -> DataFrame:
    """Publisher-hours whose click count or mean bid is far from that publisher's usual hour.

    Robust z-scores: distance from the publisher's median hour, in units of
    1.4826 x the median absolute deviation (a standard-deviation estimate that
    a burst of invalid traffic cannot inflate).  A publisher with fewer than
    ``min_hours`` active hours is compared with the usual hour of all
    publishers, and one whose hours hardly differ with the usual deviation of
    all.  The unit is never below the noise of a count (the root of the median)
    or a tenth of the median bid.
    """
    clicks = timed_events(tracking, "job_id", "custom_track", "publisher_id", "bid").where(
        F.col("custom_track") == "click")
    hourly = clicks.groupBy(F.coalesce("publisher_id", F.lit(0)).alias("publisher_id"),
                            F.date_trunc("hour", "event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("clicks"), F.avg(F.coalesce(F.col("bid").cast("double"), F.lit(0.0))).alias("mean_bid"))
    medians = [F.percentile_approx("clicks", 0.5, 10_000).cast("double").alias("median_clicks"),
               F.percentile_approx("mean_bid", 0.5, 10_000).alias("median_bid")]
    own = hourly.groupBy("publisher_id").agg(*medians, F.count(F.lit(1)).alias("active_hours"))
    known = F.col("active_hours") >= min_hours
    baseline = own.withColumn("all", hourly.agg(F.struct(*medians)).scalar()).select(
        "publisher_id", known.alias("known"),
        *[F.when(known, F.col(c)).otherwise(F.col(f"all.{c}")).alias(c) for c in ("median_clicks", "median_bid")])
    dev = hourly.join(baseline, "publisher_id")
    deviations = [F.percentile_approx(F.abs(F.col("clicks") - F.col("median_clicks")), 0.5, 10_000).alias("mad_clicks"),
                  F.percentile_approx(F.abs(F.col("mean_bid") - F.col("median_bid")), 0.5, 10_000).alias("mad_bid")]
    scored = (dev.join(dev.groupBy("publisher_id").agg(*deviations), "publisher_id")
              .withColumn("all", dev.agg(F.struct(*deviations)).scalar()))

    def z(value, center, spread, least):
        usual = F.when(F.col("known") & (F.col(spread) > 0), F.col(spread)).otherwise(F.col(f"all.{spread}"))
        return (F.col(value) - F.col(center)) / F.greatest(usual * 1.4826, least)

    scored = (scored.withColumn("z_clicks", z("clicks", "median_clicks", "mad_clicks", F.sqrt("median_clicks")))
              .withColumn("z_bid", z("mean_bid", "median_bid", "mad_bid", F.greatest(F.col("median_bid") * 0.1, F.lit(0.01)))))
    flag_clicks = F.abs("z_clicks") > threshold
    flag_bid = F.abs("z_bid") > threshold
    reason = (F.when(flag_clicks & flag_bid, "clicks_and_bid").when(flag_clicks, "clicks").when(flag_bid, "bid"))
    names = broadcast_if_small(master_publisher.select(F.col("id").try_cast("int").alias("publisher_id"), "publisher_name"))
    flagged = scored.where(flag_clicks | flag_bid)
    return flagged.join(names, "publisher_id", "left").select(
        F.col("publisher_id").cast("int"), "publisher_name", "event_hour", "clicks", "mean_bid", "median_clicks",
        "median_bid", "z_clicks", "z_bid", reason.alias("reason"))
