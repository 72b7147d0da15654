"""The event topic: Spark's Kafka source and sink, or a Parquet folder with the same layout.

The Kafka connector is not bundled with PySpark; ``fmt="kafka"`` needs the
``spark-sql-kafka`` package on the classpath.  The Parquet layout (binary
``key`` and ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``) is what Spark's Kafka source returns, so the same
downstream code serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.schemas import TOPIC_SCHEMA

DEFAULT_TOPIC = "cassandra-events"


def read_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
               topic: str = DEFAULT_TOPIC, **options: str) -> DataFrame:
    """A bounded read of the whole topic, from the earliest offset."""
    if fmt == "kafka":
        return (spark.read.format("kafka").option("subscribe", topic)
                .option("startingOffsets", "earliest").option("endingOffsets", "latest")
                .options(**options).load())
    return spark.read.schema(TOPIC_SCHEMA).format(fmt).options(**options).load(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                      topic: str = DEFAULT_TOPIC, **options: str) -> DataFrame:
    """The topic as an unbounded stream; progress lives in the query's checkpoint."""
    if fmt == "kafka":
        return (spark.readStream.format("kafka").option("subscribe", topic)
                .option("startingOffsets", "earliest").options(**options).load())
    return spark.readStream.schema(TOPIC_SCHEMA).format(fmt).options(**options).load(path)


def as_topic_rows(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """key and value as bytes plus the topic name: the columns a Kafka sink takes."""
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                           F.lit(topic).alias("topic"))


def write_topic(messages: DataFrame, path: str | None = None, fmt: str = "parquet",
                topic: str = DEFAULT_TOPIC, **options: str) -> None:
    """Append keyed messages to the topic."""
    rows = as_topic_rows(messages, topic)
    if fmt == "kafka":
        rows.write.format("kafka").options(**options).save()
    else:
        rows.write.mode("append").format(fmt).options(**options).save(path)


def read_written_topic(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Messages appended by :func:`write_topic` to a file topic, as text."""
    return (spark.read.format(fmt).load(path)
            .select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")))
