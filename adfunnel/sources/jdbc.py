"""Database tables through Spark's JDBC source: the job dimension and the fact store's mark.

Both reads push their work into the database with the ``query`` option:
the dimension reads four of the job table's columns, and the mark is one
aggregate row.  Identifiers are quoted with ``quote`` (``"`` for ANSI
databases, a backtick for MySQL).  Pass ``url``, ``user``, ``password``,
``driver`` and partitioning options as keyword options.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.times import DEFAULT_MARK, time_literal
from adfunnel.operators.dimensions import job_dimension


def _q(name: str, quote: str) -> str:
    return f"{quote}{name}{quote}"


def read_query(spark: SparkSession, url: str, query: str, **options: str) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load()


def read_job_dimension(spark: SparkSession, url: str, table: str = "job", quote: str = '"',
                       **options: str) -> DataFrame:
    """job_id, company_id, group_id, campaign_id from the job table, projected in the database."""
    cols = ", ".join(_q(c, quote) for c in ("id", "company_id", "group_id", "campaign_id"))
    return job_dimension(read_query(spark, url, f"SELECT {cols} FROM {table}", **options))


def read_fact_mark(spark: SparkSession, url: str, table: str, quote: str = '"', default: str = DEFAULT_MARK,
                   **options: str) -> dt.datetime:
    """The greatest stored ``updated_at`` computed by the database, or the default for an empty table."""
    query = f"SELECT MAX({_q('updated_at', quote)}) AS {_q('mark', quote)} FROM {table}"
    row = read_query(spark, url, query, **options).select(
        F.coalesce(F.col("mark").cast("timestamp"), time_literal(default)).alias("mark")).first()
    return row["mark"]
