"""The job dimension and the entity-table key checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.values import int_text
from adfunnel.schemas import JOB_DIMENSION_SCHEMA

log = logging.getLogger(__name__)

# Largest lookup broadcast to every task: two million rows of a few integer columns is tens of MB.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    Above the bound it is returned unmarked, and the join shuffles both
    sides on the key (AQE can still split skewed partitions).  Pass only
    the projected columns the join needs, so the count and the broadcast
    stay narrow.
    """
    n = lookup.count()
    if n <= max_rows:
        return F.broadcast(lookup)
    log.info("lookup of %d rows is over the broadcast bound %d: joining by shuffle", n, max_rows)
    return lookup


def job_dimension(job: DataFrame) -> DataFrame:
    """job_id, company_id, group_id, campaign_id as integers; text ids that are not integers become null."""
    return job.select(F.col("id").try_cast("int").alias("job_id"), int_text("company_id").alias("company_id"),
                      int_text("group_id").alias("group_id"), int_text("campaign_id").alias("campaign_id"))


def empty_job_dimension(spark: SparkSession) -> DataFrame:
    """Stand-in used only on explicit request when the job table cannot be opened."""
    log.warning("job dimension unavailable: using an empty dimension, every company_id becomes 0")
    return spark.createDataFrame([], JOB_DIMENSION_SCHEMA)


def company_lookup(dimension: DataFrame) -> DataFrame:
    """job_id to company_id, only for jobs whose company is an integer; others resolve to 0 later."""
    return dimension.select("job_id", "company_id").where(F.col("company_id").isNotNull())


def enrich_company(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join of facts to the job's company; unknown jobs and companies give 0.

    The two-column lookup is broadcast only when its row count is under the
    bound; otherwise both sides shuffle on ``job_id``.
    """
    out = facts.join(broadcast_if_small(company_lookup(dimension)), "job_id", "left")
    return out.withColumn("company_id", F.coalesce(F.col("company_id"), F.lit(0)))


def dimension_int_keys(job: DataFrame) -> DataFrame:
    """Each job's campaign and group id that reads as an integer, duplicates kept."""
    pairs = job.select(F.explode(F.array(
        F.struct(F.lit("campaign").alias("kind"), int_text("campaign_id").alias("id")),
        F.struct(F.lit("group").alias("kind"), int_text("group_id").alias("id")))).alias("p"))
    return pairs.select("p.kind", "p.id").where(F.col("id").isNotNull())


def distinct_publishers(master_publisher: DataFrame) -> DataFrame:
    """Every publisher id once, whatever its status."""
    return master_publisher.select(F.col("id").alias("publisher_id")).distinct()


def require_dimensions(job: DataFrame, master_publisher: DataFrame) -> DataFrame:
    """Counts of job ids, integer campaign and group ids, and publisher ids; ``ok`` when above 0."""
    j = job.agg(F.count("id").alias("job"), F.count(int_text("campaign_id")).alias("campaign"),
                F.count(int_text("group_id")).alias("group"))
    counts = j.withColumn("publisher", master_publisher.agg(F.count("id")).scalar())
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_set"), F.col(f"`{k}`").alias("keys")) for k in ("job", "campaign", "group", "publisher")
    ])).alias("r")).select("r.key_set", "r.keys")
    return stacked.withColumn("ok", F.col("keys") > 0)


def assert_dimensions(report: DataFrame) -> DataFrame:
    """Raise when any key set of a ``require_dimensions`` report is empty (a four-row action)."""
    empty = [r["key_set"] for r in report.collect() if not r["ok"]]
    if empty:
        raise ValueError(f"no keys to draw events from: {', '.join(empty)}")
    return report
