"""Named tables kept as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel.schemas import TRACKING_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """The raw event table under its declared 29-column schema."""
    return read_table(spark, folder, "tracking", TRACKING_SCHEMA)
