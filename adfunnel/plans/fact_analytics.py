"""Jobs over the hourly fact store and the entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.functions.times import DEFAULT_MARK
from adfunnel.operators import fact_reports as R
from adfunnel.operators.events import batch_events, is_counted, tracking_events
from adfunnel.plans import sql_parts as Q
from adfunnel.schemas import STORED_FACT_SCHEMA
from adfunnel.session import ensure_utc
from adfunnel.sources.tables import read_table, read_tracking


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA)


def daily_job_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per job, date, publisher, campaign and group with summed measures and a recomputed mean bid."""
    return R.daily_job_facts(_facts(spark, folder))


def company_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend, clicks and applications per stored company id, with the company's name."""
    return R.company_daily_spend(_facts(spark, folder), read_table(spark, folder, "company"))


def publisher_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clicks, spend, applications, conversions and cost per click per publisher."""
    return R.publisher_daily_performance(_facts(spark, folder), read_table(spark, folder, "master_publisher"))


def campaign_spend_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's total fact spend against its total budget."""
    return R.campaign_spend_vs_budget(_facts(spark, folder), read_table(spark, folder, "campaign"))


def group_budget_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad group's fact clicks and spend against its group budget."""
    return R.group_budget_usage(_facts(spark, folder), read_table(spark, folder, "ad_group"))


def funnel_rates_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel per campaign with conversion and qualification rates."""
    return R.funnel_rates_by_campaign(_facts(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, spend and applications by hour of day over all dates."""
    return R.hour_of_day_profile(_facts(spark, folder))


def top_jobs_by_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, the ten jobs with the most clicks."""
    return R.top_jobs_by_daily_clicks(_facts(spark, folder))


def publisher_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each publisher's share of each day's total spend."""
    return R.publisher_spend_share(_facts(spark, folder))


def cumulative_campaign_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running spend and clicks per campaign, date by date."""
    return R.cumulative_campaign_spend(_facts(spark, folder))


def cost_per_application_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, applications and cost per application per company."""
    return R.cost_per_application_by_company(_facts(spark, folder))


def rolling_7day_job_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and date, the day's clicks and the 7-day sum and mean."""
    return R.rolling_7day_job_clicks(_facts(spark, folder))


def campaign_hourly_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free hourly clicks and spend series per campaign."""
    return R.campaign_hourly_series_filled(_facts(spark, folder))


def spend_rollup_company_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and clicks per company and campaign with subtotals and a grand total."""
    return R.spend_rollup_company_campaign(_facts(spark, folder))


def campaign_budget_exhaustion(spark: SparkSession, folder: str) -> DataFrame:
    """The first hour at which each budgeted campaign's running spend reached its budget."""
    return R.campaign_budget_exhaustion(_facts(spark, folder), read_table(spark, folder, "campaign"))


def stored_fact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored fact rows equal in every column but the store id."""
    return R.stored_fact_duplicates(_facts(spark, folder))


def fact_reconciliation_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, the fact store's totals beside the totals recounted from the raw tracking table."""
    events = batch_events(tracking_events(read_tracking(spark, folder)), DEFAULT_MARK)
    return R.fact_reconciliation_by_date(_facts(spark, folder), events.where(is_counted()))


# ----------------------------------------------------------------- reference SQL (DuckDB)

_NF = Q.NORMALIZED_FACTS.strip()

DAILY_JOB_FACTS_SQL = f"""
WITH {_NF}
SELECT job_id, dates, publisher_id, campaign_id, group_id, sum(clicks) AS clicks, sum(conversion) AS conversion,
       sum(qualified_application) AS qualified_application,
       sum(disqualified_application) AS disqualified_application, sum(spend_hour) AS spend_hour,
       CASE WHEN sum(clicks) > 0 THEN sum(spend_hour) / sum(clicks) ELSE 0.0 END AS bid_set
FROM nf GROUP BY job_id, dates, publisher_id, campaign_id, group_id"""

COMPANY_DAILY_SPEND_SQL = f"""
WITH {_NF},
agg AS (SELECT company_id, dates, sum(clicks) AS clicks, sum(spend_hour) AS spend, sum(conversion) AS conversion,
               sum(qualified_application) AS qualified, sum(disqualified_application) AS disqualified
        FROM nf GROUP BY company_id, dates)
SELECT a.company_id, a.dates, c.name, a.clicks, a.spend, a.conversion, a.qualified, a.disqualified
FROM agg a LEFT JOIN company c ON c.id = a.company_id"""

PUBLISHER_DAILY_PERFORMANCE_SQL = f"""
WITH {_NF},
agg AS (SELECT publisher_id, dates, sum(clicks) AS clicks, sum(spend_hour) AS spend,
               sum(qualified_application + disqualified_application) AS applications, sum(conversion) AS conversion
        FROM nf GROUP BY publisher_id, dates)
SELECT a.publisher_id, a.dates, m.publisher_name, a.clicks, a.spend, a.applications, a.conversion,
       CASE WHEN a.clicks <> 0 THEN a.spend / a.clicks END AS cpc
FROM agg a LEFT JOIN master_publisher m ON m.id = a.publisher_id"""

CAMPAIGN_SPEND_VS_BUDGET_SQL = f"""
WITH {_NF},
spend AS (SELECT CAST(campaign_id AS BIGINT) AS campaign_id, sum(spend_hour) AS spend
          FROM nf WHERE campaign_id <> 0 GROUP BY 1),
budget AS (SELECT id AS campaign_id, {Q.decimal_text('budget_total')} AS budget FROM campaign)
SELECT coalesce(s.campaign_id, b.campaign_id) AS campaign_id, coalesce(s.spend, 0.0) AS spend, b.budget,
       b.budget - coalesce(s.spend, 0.0) AS remaining,
       CASE WHEN b.budget <> 0 THEN coalesce(s.spend, 0.0) / b.budget END AS spent_share
FROM spend s FULL OUTER JOIN budget b ON s.campaign_id = b.campaign_id"""

GROUP_BUDGET_USAGE_SQL = f"""
WITH {_NF},
usage AS (SELECT CAST(group_id AS BIGINT) AS group_id, sum(clicks) AS clicks, sum(spend_hour) AS spend
          FROM nf GROUP BY 1)
SELECT g.id AS group_id, coalesce(u.clicks, 0) AS clicks, coalesce(u.spend, 0.0) AS spend,
       {Q.decimal_text('g.budget_group')} AS budget,
       coalesce(u.spend, 0.0) > {Q.decimal_text('g.budget_group')} AS over_budget
FROM ad_group g LEFT JOIN usage u ON u.group_id = g.id"""

FUNNEL_RATES_BY_CAMPAIGN_SQL = f"""
WITH {_NF},
agg AS (SELECT campaign_id, dates, sum(clicks) AS clicks, sum(conversion) AS conversion,
               sum(qualified_application) AS qualified, sum(disqualified_application) AS disqualified
        FROM nf GROUP BY campaign_id, dates)
SELECT *, CASE WHEN clicks <> 0 THEN conversion / clicks END AS conversion_rate,
       CASE WHEN qualified + disqualified <> 0 THEN qualified / (qualified + disqualified) END AS qualified_rate
FROM agg"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {_NF}
SELECT hours, sum(clicks) AS clicks, sum(spend_hour) AS spend,
       sum(qualified_application + disqualified_application) AS applications, count(DISTINCT dates) AS days,
       CASE WHEN count(DISTINCT dates) <> 0 THEN sum(clicks) / count(DISTINCT dates) END AS clicks_per_day
FROM nf GROUP BY hours"""

TOP_JOBS_BY_DAILY_CLICKS_SQL = f"""
WITH {_NF},
per_job AS (SELECT dates, job_id, sum(clicks) AS clicks FROM nf WHERE dates IS NOT NULL GROUP BY dates, job_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dates ORDER BY clicks DESC, job_id ASC) AS rank FROM per_job)
SELECT dates, CAST(rank AS INTEGER) AS rank, job_id, clicks FROM ranked WHERE rank <= 10"""

PUBLISHER_SPEND_SHARE_SQL = f"""
WITH {_NF},
per_pub AS (SELECT dates, publisher_id, sum(spend_hour) AS spend FROM nf GROUP BY dates, publisher_id)
SELECT dates, publisher_id, spend, sum(spend) OVER (PARTITION BY dates) AS day_spend,
       CASE WHEN sum(spend) OVER (PARTITION BY dates) <> 0 THEN spend / sum(spend) OVER (PARTITION BY dates) END AS share
FROM per_pub"""

CUMULATIVE_CAMPAIGN_SPEND_SQL = f"""
WITH {_NF},
daily AS (SELECT campaign_id, dates, sum(spend_hour) AS day_spend, sum(clicks) AS day_clicks
          FROM nf WHERE dates IS NOT NULL GROUP BY campaign_id, dates)
SELECT campaign_id, dates, day_spend,
       sum(day_spend) OVER (PARTITION BY campaign_id ORDER BY dates) AS running_spend, day_clicks,
       sum(day_clicks) OVER (PARTITION BY campaign_id ORDER BY dates) AS running_clicks
FROM daily"""

COST_PER_APPLICATION_BY_COMPANY_SQL = f"""
WITH {_NF},
agg AS (SELECT company_id, sum(spend_hour) AS spend, sum(qualified_application) AS qualified,
               sum(disqualified_application) AS disqualified, sum(conversion) AS conversion
        FROM nf GROUP BY company_id)
SELECT *, qualified + disqualified AS applications,
       CASE WHEN qualified + disqualified <> 0 THEN spend / (qualified + disqualified) END AS cost_per_application,
       CASE WHEN qualified <> 0 THEN spend / qualified END AS cost_per_qualified
FROM agg"""

_VALID_DATE = "CASE WHEN regexp_full_match(dates, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(dates AS DATE) END"

ROLLING_7DAY_JOB_CLICKS_SQL = f"""
WITH daily AS (
    SELECT coalesce(job_id, 0) AS job_id, {_VALID_DATE} AS date, sum(coalesce(clicks, 0)) AS day_clicks
    FROM hourly_facts WHERE {_VALID_DATE} IS NOT NULL GROUP BY 1, 2)
SELECT job_id, date, day_clicks,
       sum(day_clicks) OVER (PARTITION BY job_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS clicks_7d,
       sum(day_clicks) OVER (PARTITION BY job_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS mean_7d
FROM daily"""

CAMPAIGN_HOURLY_SERIES_FILLED_SQL = f"""
WITH series AS (
    SELECT coalesce(campaign_id, 0) AS campaign_id,
           CAST({_VALID_DATE} AS TIMESTAMP) + hours * INTERVAL 1 HOUR AS hour_start,
           sum(coalesce(clicks, 0)) AS clicks, sum(coalesce(spend_hour, 0.0)) AS spend
    FROM hourly_facts WHERE {_VALID_DATE} IS NOT NULL AND hours BETWEEN 0 AND 23 GROUP BY 1, 2),
spans AS (SELECT campaign_id, min(hour_start) AS lo, max(hour_start) AS hi FROM series GROUP BY 1),
grid AS (SELECT campaign_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM spans)
SELECT g.campaign_id, g.hour_start, coalesce(s.clicks, 0) AS clicks, coalesce(s.spend, 0.0) AS spend,
       s.campaign_id IS NOT NULL AS has_rows
FROM grid g LEFT JOIN series s ON s.campaign_id = g.campaign_id AND s.hour_start = g.hour_start"""

SPEND_ROLLUP_COMPANY_CAMPAIGN_SQL = f"""
WITH {_NF}
SELECT 'campaign' AS level, company_id, campaign_id, sum(clicks) AS clicks, sum(spend_hour) AS spend
FROM nf GROUP BY company_id, campaign_id
UNION ALL SELECT 'company', company_id, NULL, sum(clicks), sum(spend_hour) FROM nf GROUP BY company_id
UNION ALL SELECT 'total', NULL, NULL, coalesce(sum(clicks), 0), coalesce(sum(spend_hour), 0) FROM nf"""

CAMPAIGN_BUDGET_EXHAUSTION_SQL = f"""
WITH hourly AS (
    SELECT CAST(campaign_id AS BIGINT) AS campaign_id, dates, hours, sum(coalesce(spend_hour, 0.0)) AS spend
    FROM hourly_facts WHERE dates IS NOT NULL AND hours IS NOT NULL GROUP BY 1, 2, 3),
budget AS (SELECT id AS campaign_id, {Q.decimal_text('budget_total')} AS budget FROM campaign),
running AS (
    SELECT h.campaign_id, b.budget, dates, hours,
           sum(spend) OVER (PARTITION BY h.campaign_id ORDER BY dates, hours
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_spend
    FROM hourly h JOIN budget b ON b.campaign_id = h.campaign_id WHERE b.budget > 0),
reached AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY dates, hours) AS n
    FROM running WHERE running_spend >= budget)
SELECT campaign_id, budget, dates, hours, running_spend FROM reached WHERE n = 1"""

STORED_FACT_DUPLICATES_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, job_id, dates, hours, timezone('UTC', updated_at) AS updated_at
FROM hourly_facts
GROUP BY job_id, dates, hours, disqualified_application, qualified_application, conversion, company_id,
         group_id, campaign_id, publisher_id, bid_set, clicks, spend_hour, sources, updated_at
HAVING count(*) > 1"""

FACT_RECONCILIATION_SQL = f"""
WITH {_NF},
store AS (SELECT dates, sum(clicks) AS store_clicks, sum(conversion) AS store_conversion,
                 sum(qualified_application + disqualified_application) AS store_applications,
                 sum(spend_hour) AS store_spend
          FROM nf WHERE dates IS NOT NULL GROUP BY dates),
ev AS (SELECT {Q.strict_time('ts')} AS t, job_id, custom_track, bid FROM tracking),
raw AS (SELECT strftime(t, '%Y-%m-%d') AS dates, count(*) FILTER (WHERE custom_track = 'click') AS raw_clicks,
               count(*) FILTER (WHERE custom_track = 'conversion') AS raw_conversion,
               count(*) FILTER (WHERE custom_track IN ('qualified', 'unqualified')) AS raw_applications,
               CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS raw_spend
        FROM ev WHERE t IS NOT NULL AND t > {Q.DEFAULT_MARK_SQL} AND job_id IS NOT NULL
          AND custom_track IN {Q.COUNTED_SQL} GROUP BY 1)
SELECT coalesce(s.dates, r.dates) AS dates, coalesce(store_clicks, 0) AS store_clicks, coalesce(raw_clicks, 0) AS raw_clicks,
       coalesce(store_clicks, 0) - coalesce(raw_clicks, 0) AS clicks_diff,
       coalesce(store_conversion, 0) AS store_conversion, coalesce(raw_conversion, 0) AS raw_conversion,
       coalesce(store_applications, 0) AS store_applications, coalesce(raw_applications, 0) AS raw_applications,
       coalesce(store_spend, 0.0) AS store_spend, coalesce(raw_spend, 0.0) AS raw_spend,
       coalesce(store_spend, 0.0) - coalesce(raw_spend, 0.0) AS spend_diff
FROM store s FULL OUTER JOIN raw r ON s.dates = r.dates"""
