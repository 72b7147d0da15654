"""Reports over the hourly fact store.

Every stored row counts, repeated loads and doubled rows included; null ids,
counts and spend read as 0; a stored mean bid is never used, it is always
recomputed as spend over clicks.  Each report is one or two keyed aggregates;
windows run only over already aggregated, per-key series whose length is
bounded by the calendar, not by the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.values import decimal_text
from adfunnel.operators.dimensions import broadcast_if_small
from adfunnel.operators.facts import normalize_stored_facts
from adfunnel.operators.repeats import rows_with_repeated_hash
from adfunnel.schemas import FACT_COLUMNS


def _ratio(num, den):
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def _sums(*pairs):
    return [F.sum(src).alias(out) for src, out in pairs]


def daily_job_facts(facts: DataFrame) -> DataFrame:
    """One row per job, date, publisher, campaign and group with summed measures and a correct mean bid."""
    keys = ["job_id", "dates", "publisher_id", "campaign_id", "group_id"]
    agg = normalize_stored_facts(facts).groupBy(*keys).agg(*_sums(
        ("clicks", "clicks"), ("conversion", "conversion"), ("qualified_application", "qualified_application"),
        ("disqualified_application", "disqualified_application"), ("spend_hour", "spend_hour")))
    return agg.withColumn("bid_set", F.when(F.col("clicks") > 0, F.col("spend_hour") / F.col("clicks")).otherwise(0.0))


def company_daily_spend(facts: DataFrame, company: DataFrame) -> DataFrame:
    """Daily spend, clicks and applications per stored company id, with the company's name."""
    agg = normalize_stored_facts(facts).groupBy("company_id", "dates").agg(*_sums(
        ("clicks", "clicks"), ("spend_hour", "spend"), ("conversion", "conversion"),
        ("qualified_application", "qualified"), ("disqualified_application", "disqualified")))
    names = broadcast_if_small(company.select(F.col("id").alias("cid"), "name"))
    out = agg.join(names, agg.company_id.cast("bigint") == names.cid, "left")
    return out.select(F.col("company_id").cast("int"), "dates", "name", "clicks", "spend", "conversion",
                      "qualified", "disqualified")


def publisher_daily_performance(facts: DataFrame, master_publisher: DataFrame) -> DataFrame:
    """Daily clicks, spend, applications, conversions and cost per click per publisher."""
    agg = normalize_stored_facts(facts).groupBy("publisher_id", "dates").agg(
        F.sum("clicks").alias("clicks"), F.sum("spend_hour").alias("spend"),
        F.sum(F.col("qualified_application") + F.col("disqualified_application")).alias("applications"),
        F.sum("conversion").alias("conversion"))
    names = broadcast_if_small(master_publisher.select(F.col("id").alias("pid"), "publisher_name"))
    out = agg.join(names, agg.publisher_id.cast("bigint") == names.pid, "left")
    return out.select(F.col("publisher_id").cast("int"), "dates", "publisher_name", "clicks", "spend",
                      "applications", "conversion", _ratio("spend", "clicks").alias("cpc"))


def campaign_budgets(campaign: DataFrame) -> DataFrame:
    """campaign id and its total budget read as a plain decimal number (null otherwise)."""
    return campaign.select(F.col("id").alias("campaign_id"), decimal_text("budget_total").alias("budget"))


def campaign_spend_vs_budget(facts: DataFrame, campaign: DataFrame) -> DataFrame:
    """Total fact spend per campaign against its budget, for campaigns in the table or in the facts."""
    spend = (normalize_stored_facts(facts).where(F.col("campaign_id") != 0)
             .groupBy(F.col("campaign_id").cast("bigint").alias("campaign_id"))
             .agg(F.sum("spend_hour").alias("spend")))
    out = spend.join(campaign_budgets(campaign), "campaign_id", "full")
    out = out.withColumn("spend", F.coalesce(F.col("spend"), F.lit(0.0)))
    return out.select("campaign_id", "spend", "budget", (F.col("budget") - F.col("spend")).alias("remaining"),
                      _ratio("spend", "budget").alias("spent_share"))


def group_budget_usage(facts: DataFrame, ad_group: DataFrame) -> DataFrame:
    """Per ad group: fact clicks and spend against the group budget."""
    usage = (normalize_stored_facts(facts)
             .groupBy(F.col("group_id").cast("bigint").alias("group_id"))
             .agg(F.sum("clicks").alias("clicks"), F.sum("spend_hour").alias("spend")))
    groups = ad_group.select(F.col("id").alias("group_id"), decimal_text("budget_group").alias("budget"))
    out = groups.join(usage, "group_id", "left")
    out = out.select("group_id", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
                     F.coalesce("spend", F.lit(0.0)).alias("spend"), "budget")
    return out.withColumn("over_budget", F.col("spend") > F.col("budget"))


def funnel_rates_by_campaign(facts: DataFrame) -> DataFrame:
    """Daily funnel per campaign with conversion and qualification rates (uncapped)."""
    agg = normalize_stored_facts(facts).groupBy("campaign_id", "dates").agg(*_sums(
        ("clicks", "clicks"), ("conversion", "conversion"), ("qualified_application", "qualified"),
        ("disqualified_application", "disqualified")))
    apps = F.col("qualified") + F.col("disqualified")
    return agg.select(F.col("campaign_id").cast("int"), "dates", "clicks", "conversion", "qualified", "disqualified",
                      _ratio("conversion", "clicks").alias("conversion_rate"),
                      F.when(apps != 0, F.col("qualified") / apps).alias("qualified_rate"))


def hour_of_day_profile(facts: DataFrame) -> DataFrame:
    """Traffic by hour of day over all dates; ``days`` counts distinct dates having that hour."""
    per_day = normalize_stored_facts(facts).groupBy("hours", "dates").agg(
        F.sum("clicks").alias("clicks"), F.sum("spend_hour").alias("spend"),
        F.sum(F.col("qualified_application") + F.col("disqualified_application")).alias("applications"))
    agg = per_day.groupBy("hours").agg(
        F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"), F.sum("applications").alias("applications"),
        F.count("dates").alias("days"))
    return agg.select(F.col("hours").cast("int"), "clicks", "spend", "applications", "days",
                      _ratio("clicks", "days").alias("clicks_per_day"))


def top_jobs_by_daily_clicks(facts: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """Per date, the k jobs with the most clicks; ties go to the smaller job id.

    Two-level top-k: jobs are ranked within (date, hash bucket of job) first
    and only each bucket's best k go on to the per-date ranking, so no task
    holds a whole date's job list, however many jobs a date has.
    """
    per_job = (normalize_stored_facts(facts).where(F.col("dates").isNotNull())
               .groupBy("dates", "job_id").agg(F.sum("clicks").alias("clicks")))
    order = [F.col("clicks").desc(), F.col("job_id").asc()]
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(buckets))
    local = Window.partitionBy("dates", "bucket").orderBy(*order)
    candidates = (per_job.withColumn("bucket", bucket).withColumn("r", F.row_number().over(local))
                  .where(F.col("r") <= k).drop("bucket", "r"))
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("dates").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("dates", F.col("rank").cast("int"), F.col("job_id").cast("int"),
                                                  "clicks")


def publisher_spend_share(facts: DataFrame) -> DataFrame:
    """Each publisher's share of its date's total spend."""
    per_pub = normalize_stored_facts(facts).groupBy("dates", "publisher_id").agg(F.sum("spend_hour").alias("spend"))
    day = per_pub.groupBy("dates").agg(F.sum("spend").alias("day_spend"))
    out = per_pub.join(day, per_pub.dates.eqNullSafe(day.dates), "inner").drop(day.dates)
    return out.select("dates", F.col("publisher_id").cast("int"), "spend", "day_spend",
                      _ratio("spend", "day_spend").alias("share"))


def cumulative_campaign_spend(facts: DataFrame) -> DataFrame:
    """Running spend and clicks per campaign, date by date."""
    daily = (normalize_stored_facts(facts).where(F.col("dates").isNotNull())
             .groupBy("campaign_id", "dates").agg(F.sum("spend_hour").alias("day_spend"),
                                                  F.sum("clicks").alias("day_clicks")))
    w = Window.partitionBy("campaign_id").orderBy("dates").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(F.col("campaign_id").cast("int"), "dates", "day_spend",
                        F.sum("day_spend").over(w).alias("running_spend"), "day_clicks",
                        F.sum("day_clicks").over(w).alias("running_clicks"))


def cost_per_application_by_company(facts: DataFrame) -> DataFrame:
    """Spend, applications and cost per application per company."""
    agg = normalize_stored_facts(facts).groupBy("company_id").agg(*_sums(
        ("spend_hour", "spend"), ("qualified_application", "qualified"),
        ("disqualified_application", "disqualified"), ("conversion", "conversion")))
    agg = agg.withColumn("applications", F.col("qualified") + F.col("disqualified"))
    return agg.select(F.col("company_id").cast("int"), "spend", "qualified", "disqualified", "conversion",
                      "applications", _ratio("spend", "applications").alias("cost_per_application"),
                      _ratio("spend", "qualified").alias("cost_per_qualified"))


def valid_fact_date(dates="dates"):
    """A stored ``dates`` text as a date when it is a real yyyy-MM-dd date."""
    c = F.col(dates)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))


def rolling_7day_job_clicks(facts: DataFrame) -> DataFrame:
    """Per job and date: that day's clicks and the sum and mean over the 7 calendar days ending then."""
    daily = (facts.select(F.coalesce("job_id", F.lit(0)).alias("job_id"), valid_fact_date().alias("date"),
                          F.coalesce("clicks", F.lit(0)).alias("clicks"))
             .where(F.col("date").isNotNull())
             .groupBy("job_id", "date").agg(F.sum("clicks").alias("day_clicks")))
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("job_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(F.col("job_id").cast("int"), "date", "day_clicks",
                        F.sum("day_clicks").over(w).alias("clicks_7d")) \
        .withColumn("mean_7d", F.col("clicks_7d") / 7.0)


def campaign_hourly_series(facts: DataFrame) -> DataFrame:
    """Clicks and spend per campaign and hour start, from rows with a valid date and hour."""
    hour_start = F.timestamp_seconds(F.unix_timestamp(valid_fact_date().cast("timestamp")) + F.col("hours") * 3600)
    return (facts.where(F.col("hours").between(0, 23))
            .select(F.coalesce("campaign_id", F.lit(0)).alias("campaign_id"), hour_start.alias("hour_start"),
                    F.coalesce("clicks", F.lit(0)).alias("clicks"), F.coalesce("spend_hour", F.lit(0.0)).alias("spend"))
            .where(F.col("hour_start").isNotNull())
            .groupBy("campaign_id", "hour_start").agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend")))


def campaign_hourly_series_filled(facts: DataFrame) -> DataFrame:
    """A gap-free hourly series per campaign between its first and last hour, zeros where no row exists.

    Each stored hour also gives the empty hours up to the next one.  They are
    expanded by year, then day, then hour, so a gap of centuries (a fact dated
    9999) is spread over tasks and never held as one array.
    """
    series = campaign_hourly_series(facts)
    following = F.lead("hour_start").over(Window.partitionBy("campaign_id").orderBy("hour_start"))
    spans = series.withColumn("last", F.coalesce(following - F.expr("INTERVAL 1 HOUR"), "hour_start"))
    years = (spans.withColumn("year", F.explode(F.sequence(F.year("hour_start"), F.year("last"))))
             .repartition("campaign_id", "year"))
    first_day, last_day = F.to_date("hour_start"), F.to_date("last")
    days = years.withColumn("day", F.explode(F.sequence(
        F.greatest(first_day, F.make_date("year", F.lit(1), F.lit(1))),
        F.least(last_day, F.make_date("year", F.lit(12), F.lit(31))))))
    hours = days.withColumn("hour", F.explode(F.sequence(
        F.when(F.col("day") == first_day, F.hour("hour_start")).otherwise(0),
        F.when(F.col("day") == last_day, F.hour("last")).otherwise(23))))
    at = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 + F.col("hour") * 3600)
    stored = at == F.col("hour_start")
    return hours.select(F.col("campaign_id").cast("int"), at.alias("hour_start"),
                        F.when(stored, F.col("clicks")).otherwise(0).cast("bigint").alias("clicks"),
                        F.when(stored, F.col("spend")).otherwise(0.0).alias("spend"), stored.alias("has_rows"))


def spend_rollup_company_campaign(facts: DataFrame) -> DataFrame:
    """Spend and clicks per company and campaign, with company subtotals and a grand total."""
    norm = normalize_stored_facts(facts)
    sums = _sums(("clicks", "clicks"), ("spend_hour", "spend"))
    parts = norm.rollup("company_id", "campaign_id").agg(*sums, F.grouping_id().alias("gid")).where("gid < 3")
    total = norm.agg(*sums).fillna(0).withColumns({"gid": F.lit(3), "company_id": F.lit(None), "campaign_id": F.lit(None)})  # also without facts
    level = F.when(F.col("gid") == 0, "campaign").when(F.col("gid") == 1, "company").otherwise("total")
    return parts.unionByName(total).select(level.alias("level"), F.col("company_id").cast("int"), F.col("campaign_id").cast("int"),
                                           "clicks", "spend")


def campaign_budget_exhaustion(facts: DataFrame, campaign: DataFrame) -> DataFrame:
    """For each campaign with a positive budget, the first hour at which running spend reached it."""
    hourly = (facts.where(F.col("dates").isNotNull() & F.col("hours").isNotNull())
              .groupBy(F.col("campaign_id").cast("bigint").alias("campaign_id"), "dates", "hours")
              .agg(F.sum(F.coalesce("spend_hour", F.lit(0.0))).alias("spend")))
    budgets = broadcast_if_small(campaign_budgets(campaign).where(F.col("budget") > 0))
    joined = hourly.join(budgets, "campaign_id", "inner")
    w = (Window.partitionBy("campaign_id").orderBy("dates", "hours")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = joined.withColumn("running_spend", F.sum("spend").over(w)).where(F.col("running_spend") >= F.col("budget"))
    first = running.groupBy("campaign_id", "budget").agg(F.min(F.struct("dates", "hours", "running_spend")).alias("f"))
    return first.select("campaign_id", "budget", "f.dates", F.col("f.hours").cast("int").alias("hours"), "f.running_spend")


def stored_fact_duplicates(stored: DataFrame, max_candidates: int = 2_000_000) -> DataFrame:
    """Groups of stored rows equal in all 15 fact columns (nulls equal), with the least id and the copy count.

    Rows whose hash over the 15 columns is unique are skipped when that pays
    off (see :mod:`adfunnel.operators.repeats`).
    """
    rows = rows_with_repeated_hash(stored, F.xxhash64(*FACT_COLUMNS), max_candidates)
    groups = rows.groupBy(*FACT_COLUMNS).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("first_id", "copies", "job_id", "dates", "hours", "updated_at")


def fact_reconciliation_by_date(facts: DataFrame, counted_events: DataFrame) -> DataFrame:
    """Per date: the store's summed measures beside the same measures recounted from raw events.

    ``counted_events`` are typed events with ``event_time``, ``custom_track``
    and ``bid`` (already restricted to the batch rules).  Differences show
    late events a load dropped (store below raw) and doubled loads (store
    above raw).  Both sides are aggregated per date before the full join.
    """
    store = normalize_stored_facts(facts).where(F.col("dates").isNotNull()).groupBy("dates").agg(
        F.sum("clicks").alias("store_clicks"), F.sum("conversion").alias("store_conversion"),
        F.sum(F.col("qualified_application") + F.col("disqualified_application")).alias("store_applications"),
        F.sum("spend_hour").alias("store_spend"))
    ct = F.col("custom_track")
    raw = counted_events.groupBy(F.date_format("event_time", "yyyy-MM-dd").alias("dates")).agg(
        F.count_if(ct == "click").alias("raw_clicks"), F.count_if(ct == "conversion").alias("raw_conversion"),
        F.count_if(ct.isin("qualified", "unqualified")).alias("raw_applications"),
        F.coalesce(F.sum(F.when(ct == "click", F.coalesce(F.col("bid").cast("double"), F.lit(0.0)))), F.lit(0.0))
        .alias("raw_spend"))
    both = store.join(raw, "dates", "full")
    zero = {c: 0 for c in ("store_clicks", "store_conversion", "store_applications", "raw_clicks",
                           "raw_conversion", "raw_applications")}
    both = both.fillna(zero).fillna({"store_spend": 0.0, "raw_spend": 0.0})
    return both.select("dates", "store_clicks", "raw_clicks", (F.col("store_clicks") - F.col("raw_clicks")).alias("clicks_diff"),
                       "store_conversion", "raw_conversion", "store_applications", "raw_applications",
                       "store_spend", "raw_spend", (F.col("store_spend") - F.col("raw_spend")).alias("spend_diff"))
