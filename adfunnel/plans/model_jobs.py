"""Model jobs over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import models
from adfunnel.schemas import STORED_FACT_SCHEMA
from adfunnel.session import ensure_utc
from adfunnel.sources.tables import read_table, read_tracking


def click_forecast_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Next day's hourly clicks and spend per campaign, from the fact store."""
    ensure_utc(spark)
    return models.click_forecast(read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA))


def conversion_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed application propensity per job, publisher, campaign and hour of day."""
    ensure_utc(spark)
    return models.conversion_propensity(read_tracking(spark, folder), read_table(spark, folder, "job"))


def publisher_click_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher-hours with unusual click volume or bids."""
    ensure_utc(spark)
    return models.publisher_click_anomalies(read_tracking(spark, folder), read_table(spark, folder, "master_publisher"))
