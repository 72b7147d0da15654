"""Shaping funnel measures into fact rows, and re-summing stored fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.times import date_text
from adfunnel.operators.dimensions import enrich_company
from adfunnel.schemas import FACT_COLUMNS, FACT_KEY

# Lineage label on every fact row.
FACT_SOURCE = "Cassandra"
COUNT_COLUMNS = ["clicks", "conversion", "qualified_application", "disqualified_application"]
ID_COLUMNS = ["job_id", "publisher_id", "campaign_id", "group_id", "company_id"]


def mean_bid(spend="spend_hour", clicks="clicks"):
    """Mean click bid recomputed from totals, so it stays right when partial rows are summed."""
    return F.when(F.col(clicks) > 0, F.col(spend) / F.col(clicks)).otherwise(F.lit(0.0))


def fact_rows(stamped: DataFrame, dimension: DataFrame, source: str = FACT_SOURCE, extra: tuple[str, ...] = ()) -> DataFrame:
    """Counted funnel keys, stamped with the batch time, as the 15 fact columns with the job's company, after any ``extra`` ones."""
    enriched = enrich_company(stamped, dimension)
    return enriched.select(*extra,
        F.col("job_id").cast("int"), date_text("date").alias("dates"), F.col("hour").cast("int").alias("hours"),
        F.col("unqualified").cast("int").alias("disqualified_application"),
        F.col("qualified").cast("int").alias("qualified_application"),
        F.col("conversions").cast("int").alias("conversion"),
        F.col("company_id").cast("int"), F.col("group_id").cast("int"), F.col("campaign_id").cast("int"),
        F.col("publisher_id").cast("int"), mean_bid().alias("bid_set"), F.col("clicks").cast("int"),
        F.col("spend_hour").cast("double"), F.lit(source).alias("sources"),
        F.col("updated_at").cast("timestamp"))


def normalize_stored_facts(stored: DataFrame) -> DataFrame:
    """Stored rows with null ids, counts and spend read as 0; a stored mean bid is never trusted."""
    out = stored
    for c in ID_COLUMNS + COUNT_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out.withColumn("spend_hour", F.coalesce(F.col("spend_hour"), F.lit(0.0)))


def compact_facts(stored: DataFrame, order_cols=("updated_at", "id")) -> DataFrame:
    """One row per fact key: counts and spend summed, mean bid recomputed.

    company_id and sources come from the key's latest row (greatest
    ``updated_at``, then greatest id); updated_at is the key's greatest.
    Rows are not de-duplicated, so store totals are unchanged.
    """
    norm = normalize_stored_facts(stored)
    latest = F.max_by(F.struct("company_id", "sources"), F.struct(*order_cols))
    agg = norm.groupBy(*FACT_KEY).agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.sum("spend_hour").alias("spend_hour"),
        latest.alias("latest"), F.max("updated_at").alias("updated_at"))
    return agg.select(
        F.col("job_id").cast("int"), "dates", F.col("hours").cast("int"),
        F.col("disqualified_application").cast("int"), F.col("qualified_application").cast("int"),
        F.col("conversion").cast("int"), F.col("latest.company_id").cast("int").alias("company_id"),
        F.col("group_id").cast("int"), F.col("campaign_id").cast("int"), F.col("publisher_id").cast("int"),
        mean_bid().alias("bid_set"), F.col("clicks").cast("int"), F.col("spend_hour").cast("double"),
        F.col("latest.sources").alias("sources"), "updated_at")


def merge_facts(stored: DataFrame, new: DataFrame, source: str = FACT_SOURCE) -> DataFrame:
    """Stored rows plus a new load batch, one row per fact key with running totals.

    A key that received new rows takes its company from the new rows (the
    current job dimension); otherwise from its latest stored row.
    """
    old = normalize_stored_facts(stored).select(*FACT_COLUMNS, "id", F.lit(False).alias("is_new"))
    fresh = normalize_stored_facts(new.withColumn("id", F.lit(None).cast("bigint"))) \
        .select(*FACT_COLUMNS, "id", F.lit(True).alias("is_new"))
    both = old.unionByName(fresh)
    agg = both.groupBy(*FACT_KEY).agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.sum("spend_hour").alias("spend_hour"),
        F.max(F.when(F.col("is_new"), F.col("company_id"))).alias("new_company"),
        F.max_by(F.col("company_id"), F.struct(F.col("is_new"), "updated_at", "id")).alias("old_company"),
        F.max("updated_at").alias("updated_at"))
    return agg.select(
        F.col("job_id").cast("int"), "dates", F.col("hours").cast("int"),
        F.col("disqualified_application").cast("int"), F.col("qualified_application").cast("int"),
        F.col("conversion").cast("int"),
        F.coalesce("new_company", "old_company").cast("int").alias("company_id"),
        F.col("group_id").cast("int"), F.col("campaign_id").cast("int"), F.col("publisher_id").cast("int"),
        mean_bid().alias("bid_set"), F.col("clicks").cast("int"), F.col("spend_hour").cast("double"),
        F.lit(source).alias("sources"), "updated_at")
