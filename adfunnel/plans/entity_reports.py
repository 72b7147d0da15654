"""Reports that hold jobs, campaigns and ad groups against each other and against what they spent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import entity_checks
from adfunnel.plans import sql_parts as Q
from adfunnel.schemas import STORED_FACT_SCHEMA
from adfunnel.session import ensure_utc
from adfunnel.sources.tables import read_table


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(ensure_utc(spark), folder, "hourly_facts", STORED_FACT_SCHEMA)


def broken_entity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every job, campaign and ad group of the folder whose company, campaign or group cannot be found."""
    return entity_checks.broken_links({name: read_table(spark, folder, name) for name in ("job", "campaign", "ad_group", "company")})


def spend_on_ended_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs of the folder that still cost money after their last day."""
    return entity_checks.spend_on_ended_jobs(_facts(spark, folder), read_table(spark, folder, "job"))


def job_budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Spend so far of every job of the folder against its own budget and its campaign's."""
    return entity_checks.job_budget_pacing(_facts(spark, folder), read_table(spark, folder, "job"), read_table(spark, folder, "campaign"))


# ----------------------------------------------------------------- reference SQL (DuckDB)


def _link_sql(table: str, column: str, target: str) -> str:
    return f"""
SELECT '{table}' AS table_name, id, '{column}' AS column_name, {column} AS value,
       CASE WHEN coalesce(trim({column}), '') = '' THEN 'missing' WHEN NOT regexp_full_match(trim({column}), '[0-9]+') THEN 'unreadable'
            WHEN TRY_CAST(trim({column}) AS HUGEINT) IS NULL OR TRY_CAST(trim({column}) AS HUGEINT) NOT IN (SELECT id FROM {target}) THEN 'unknown'
       END AS problem
FROM {table}"""


# The six links, each looked up in its target table.
BROKEN_LINKS_SQL = "SELECT * FROM (" + " UNION ALL ".join(_link_sql(*link) for link in entity_checks.LINKS) + ") links WHERE problem IS NOT NULL"

# Facts dated after the earlier of a job's end and close dates.
ENDED_JOBS_SQL = f"""
WITH ended AS (
    SELECT id AS job_id, least(CAST({Q.iso_time('end_date')} AS DATE), CAST({Q.iso_time('close_date')} AS DATE)) AS last_day FROM job)
SELECT job_id, last_day, sum(coalesce(clicks, 0)) AS late_clicks, sum(coalesce(spend_hour, 0)) AS late_spend,
       max(TRY_CAST(dates AS DATE)) FILTER (WHERE spend_hour > 0) AS last_spend_day
FROM hourly_facts JOIN ended USING (job_id)
WHERE regexp_full_match(dates, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND TRY_CAST(dates AS DATE) > last_day
GROUP BY job_id, last_day HAVING late_spend > 0"""


def _budget_sql(column: str) -> str:
    text = f"trim({column})"
    return f"CASE WHEN regexp_full_match({text}, '([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.[0-9]*)?') THEN CAST(replace({text}, ',', '') AS DOUBLE) END"


# Both running totals looked up per job and date by plain sums over all earlier facts.
BUDGET_PACING_SQL = f"""
WITH facts AS (SELECT coalesce(job_id, 0) AS job_id, campaign_id, dates, coalesce(spend_hour, 0) AS spend FROM hourly_facts WHERE dates IS NOT NULL),
days AS (SELECT job_id, dates, sum(spend) AS day_spend FROM facts GROUP BY ALL),
campaign_days AS (SELECT campaign_id, dates, sum(spend) AS spend FROM facts GROUP BY ALL),
budgets AS (SELECT id AS job_id, {_budget_sql('budget')} AS budget, {Q.int_text('campaign_id')} AS campaign FROM job),
limits AS (SELECT id AS campaign, {_budget_sql('budget_total')} AS limit_total FROM campaign),
sums AS (
    SELECT d.job_id, d.dates, d.day_spend, b.budget,
           (SELECT sum(e.day_spend) FROM days e WHERE e.job_id = d.job_id AND e.dates <= d.dates) AS running_spend,
           coalesce((SELECT sum(e.spend) FROM campaign_days e WHERE e.campaign_id = b.campaign AND e.dates <= d.dates), 0) > l.limit_total AS campaign_over
    FROM days d LEFT JOIN budgets b USING (job_id) LEFT JOIN limits l USING (campaign))
SELECT *, running_spend > budget AS over_budget, coalesce(running_spend > budget, false) AND NOT coalesce(campaign_over, false) AS over_first
FROM sums"""
