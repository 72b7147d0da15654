"""The JDBC paths against an embedded Derby database (in-process, no server)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from adfunnel.operators.dimensions import job_dimension
from adfunnel.plans.loading import load_facts
from adfunnel.schemas import STORED_FACT_SCHEMA
from adfunnel.session import run_dir
from adfunnel.sources.jdbc import read_fact_mark, read_job_dimension
from adfunnel.sources.tables import read_table, table_path
from adfunnel.sources.topic import read_topic
from tests.compare import spark_rows

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_jdbc_load_round(spark, root):
    folder = os.path.join(root, "sf0.001")
    url = f"jdbc:derby:{run_dir(spark, 'derby')};create=true"
    job = read_table(spark, folder, "job").select("id", "company_id", "group_id", "campaign_id")
    job.write.format("jdbc").options(url=url, dbtable="job", **DERBY).save()
    dimension = read_job_dimension(spark, url, table="job", **DERBY)
    assert spark_rows(dimension) == spark_rows(job_dimension(job))

    facts = read_table(spark, folder, "hourly_facts", STORED_FACT_SCHEMA).drop("id")
    facts.write.format("jdbc").options(url=url, dbtable="facts", **DERBY).save()
    mark = read_fact_mark(spark, url, "facts", **DERBY)
    assert mark == facts.agg(F.max("updated_at")).first()[0]

    topic = read_topic(spark, table_path(folder, "topic_messages"))
    store = {"url": url, "dbtable": "facts", **DERBY}
    appended = load_facts(spark, topic, dimension, None, fmt="jdbc", **store).count()
    assert appended > 0
    stored = spark.read.format("jdbc").options(**store).load()
    assert stored.count() == facts.count() + appended
    assert read_fact_mark(spark, url, "facts", **DERBY) > mark
    assert load_facts(spark, topic, dimension, None, fmt="jdbc", **store).count() == 0
    assert spark.read.format("jdbc").options(**store).load().count() == facts.count() + appended


def test_empty_table_mark_is_the_default(spark):
    url = f"jdbc:derby:{run_dir(spark, 'derby')};create=true"
    spark.createDataFrame([], "updated_at timestamp").write.format("jdbc").options(
        url=url, dbtable="facts", **DERBY).save()
    assert read_fact_mark(spark, url, "facts", **DERBY) == dt.datetime(1998, 1, 1)
