"""Builders of small topics, stores and dimensions for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from adfunnel.schemas import STORED_FACT_SCHEMA, TOPIC_SCHEMA, entity_schema

FIELDS = ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]


def message(ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id) -> bytes:
    body = {"ts": ts, "job_id": job_id, "custom_track": custom_track,
            "bid": None if bid is None else float(bid), "campaign_id": campaign_id, "group_id": group_id,
            "publisher_id": publisher_id, "source": "cassandra"}
    return json.dumps({k: v for k, v in body.items() if v is not None}).encode()


def topic(spark: SparkSession, rows, arrivals=None, start=dt.datetime(2024, 3, 1, 12, 0, 0)) -> DataFrame:
    """A one-partition topic; ``rows`` are message field tuples or raw bytes."""
    data = []
    for i, r in enumerate(rows):
        value = r if isinstance(r, (bytes, type(None))) else message(*r)
        arrival = arrivals[i] if arrivals else start + dt.timedelta(seconds=i)
        key = None if isinstance(r, (bytes, type(None))) or r[1] is None else str(r[1]).encode()
        data.append((key, value, "events", 0, i, arrival, 0))
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def job_table(spark: SparkSession, rows) -> DataFrame:
    """Job rows from (id, company_id text, group_id text, campaign_id text)."""
    schema = entity_schema("job")
    names = schema.fieldNames()
    out = []
    for jid, company, group, campaign in rows:
        rec = dict.fromkeys(names)
        rec.update(id=jid, company_id=company, group_id=group, campaign_id=campaign)
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, schema)


def store_with_mark(spark: SparkSession, path: str, mark: dt.datetime) -> str:
    """A fact store holding one old row whose updated_at is the mark."""
    row = (1, 99, "2000-01-01", 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0.0, "Cassandra", mark)
    spark.createDataFrame([row], STORED_FACT_SCHEMA).write.parquet(path)
    return path
