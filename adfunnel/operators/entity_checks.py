"""Checks of the entity tables against each other and against the fact store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.times import iso_time
from adfunnel.functions.values import int_text
from adfunnel.operators.dimensions import broadcast_if_small

# Table, its text column, and the table whose id it holds.
LINKS = [("job", "company_id", "company"), ("campaign", "company_id", "company"), ("ad_group", "company_id", "company"),
         ("job", "campaign_id", "campaign"), ("ad_group", "campaign_id", "campaign"), ("job", "group_id", "ad_group")]
# Digits with an optional fraction; commas only between groups of three digits.
BUDGET_PATTERN = r"^(\d+|\d{1,3}(,\d{3})+)(\.\d*)?\z"


def budget_amount(text: str) -> Column:
    """A budget text as a number; null unless it is plain digits or has commas as thousands marks."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(BUDGET_PATTERN), F.replace(trimmed, F.lit(","), F.lit("")).try_cast("double"))


def broken_links(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per entity row and link that leads nowhere: missing, unreadable, or an id that the other table lacks."""
    def of(table: str, column: str, target: str) -> DataFrame:
        text = F.trim(column)
        ids = broadcast_if_small(tables[target].select(F.col("id").cast("decimal(38,0)").alias("target_id")).distinct())
        links = tables[table].select("id", F.col(column).alias("value"), text.alias("text"),
                                     F.when(text.rlike(r"^\d+\z"), text.try_cast("decimal(38,0)")).alias("number"))
        problem = (F.when(F.coalesce(F.col("text"), F.lit("")) == "", "missing").when(~F.col("text").rlike(r"^\d+\z"), "unreadable")
                   .otherwise("unknown"))
        return (links.join(ids, F.col("number") == F.col("target_id"), "left_anti")
                .select(F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"), "value", problem.alias("problem")))
    return reduce(DataFrame.unionAll, [of(*link) for link in LINKS])


def spend_on_ended_jobs(facts: DataFrame, job: DataFrame) -> DataFrame:
    """Jobs with spend on dates after the earlier of their end and close dates; the last day itself is still paid for."""
    last_day = F.least(F.to_date(iso_time("end_date")), F.to_date(iso_time("close_date")))
    ended = job.select(F.col("id").alias("job_id"), last_day.alias("last_day")).where(F.col("last_day").isNotNull())
    date = F.when(F.col("dates").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("dates").try_cast("date"))
    spend = F.coalesce("spend_hour", F.lit(0.0))
    # One row per job and date reaches the join, however many facts a job has.
    daily = (facts.where("job_id IS NOT NULL").groupBy(F.col("job_id").cast("long").alias("job_id"), date.alias("date"))
             .agg(F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"), F.sum(spend).alias("spend"), F.max(spend > 0).alias("paid")))
    late = daily.join(broadcast_if_small(ended), "job_id").where(F.col("date") > F.col("last_day"))
    return (late.groupBy("job_id", "last_day")
            .agg(F.sum("clicks").alias("late_clicks"), F.sum("spend").alias("late_spend"),
                 F.max(F.when(F.col("paid"), F.col("date"))).alias("last_spend_day")).where("late_spend > 0"))


def job_budget_pacing(facts: DataFrame, job: DataFrame, campaign: DataFrame) -> DataFrame:
    """Per job and date, spend so far against the job's budget and its campaign's.

    A campaign's spend so far is that of all its facts, whichever job they belong to, also on dates without a fact of
    this job.  A job is over first when it has passed its own budget and its campaign has not, or has none to pass.
    """
    spend = F.coalesce("spend_hour", F.lit(0.0))
    dated = facts.where("dates IS NOT NULL")
    daily = dated.groupBy(F.coalesce("job_id", F.lit(0)).alias("job_id"), "dates").agg(F.sum(spend).alias("day_spend"))
    budgets = job.select(F.col("id").cast("int").alias("job_id"), budget_amount("budget").alias("budget"), int_text("campaign_id").alias("campaign"))
    jobs = (daily.withColumn("running_spend", F.sum("day_spend").over(Window.partitionBy("job_id").orderBy("dates")))
            .join(broadcast_if_small(budgets), "job_id", "left"))

    # Running campaign totals at every date that a job of the campaign asks for, one row per campaign and date.
    asked = jobs.where("campaign IS NOT NULL").select("campaign", "dates").distinct().withColumn("spend", F.lit(0.0))
    spent = dated.groupBy(F.col("campaign_id").alias("campaign"), "dates").agg(F.sum(spend).alias("spend")).where("campaign IS NOT NULL")
    limits = campaign.select(F.col("id").cast("int").alias("campaign"), budget_amount("budget_total").alias("campaign_budget"))
    running = (asked.unionByName(spent).groupBy("campaign", "dates").agg(F.sum("spend").alias("spend"))
               .withColumn("campaign_spend", F.sum("spend").over(Window.partitionBy("campaign").orderBy("dates")))
               .join(broadcast_if_small(limits), "campaign")
               .select("campaign", "dates", (F.col("campaign_spend") > F.col("campaign_budget")).alias("campaign_over")))
    over = F.col("running_spend") > F.col("budget")
    return (jobs.join(running, ["campaign", "dates"], "left")
            .select("job_id", "dates", "day_spend", "running_spend", "budget", over.alias("over_budget"), "campaign_over",
                    (F.coalesce(over, F.lit(False)) & ~F.coalesce("campaign_over", F.lit(False))).alias("over_first")))
