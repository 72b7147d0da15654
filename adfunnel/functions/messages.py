"""Encoding of tracker events as keyed JSON messages, and decoding them back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schemas import MESSAGE_SCHEMA

# Constant lineage written into every message.
MESSAGE_SOURCE = "cassandra"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_bid(bid) -> Column:
    """Integer bid as a double; a missing bid is 0.0."""
    return F.coalesce(_col(bid).cast("double"), F.lit(0.0))


def message_key(job_id) -> Column:
    """A job's id as decimal text, so one job's messages share a topic partition."""
    return _col(job_id).cast("string")


def encode_event_json(ts="ts", job_id="job_id", custom_track="custom_track", bid="bid",
                      campaign_id="campaign_id", group_id="group_id", publisher_id="publisher_id",
                      source=None, keep_nulls: bool = False) -> Column:
    """The eight message fields as one JSON object, in their declared order.

    Null fields are left out unless ``keep_nulls`` asks for them as JSON null.
    The bid is written as a number with a fraction, a missing bid as 0.0.
    """
    body = F.struct(
        _col(ts).cast("string").alias("ts"), _col(job_id).cast("int").alias("job_id"),
        _col(custom_track).cast("string").alias("custom_track"), normalize_bid(bid).alias("bid"),
        _col(campaign_id).cast("int").alias("campaign_id"), _col(group_id).cast("int").alias("group_id"),
        _col(publisher_id).cast("int").alias("publisher_id"),
        (F.lit(MESSAGE_SOURCE) if source is None else _col(source)).alias("source"),
    )
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(body, options)


def _parsed(value) -> Column:
    """The message struct of a value that is exactly one JSON object; null for every other value.

    The value is read as the only element of an array, because a bare object may be followed by anything.
    """
    text = F.concat(F.lit("["), _col(value).cast("string"), F.lit("]"))
    found = F.from_json(text, T.ArrayType(MESSAGE_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def is_json_object(value) -> Column:
    """True when a message value is a JSON object (possibly empty); false for null, empty or broken values."""
    return _parsed(value).isNotNull()


def decode_event_json(value) -> Column:
    """Bytes or text to the declared message struct, parsed once.

    A field that is missing or of the wrong type is null; a value that is not
    a JSON object (broken, cut off, an array, a bare string) reads as null,
    and so does each of its fields.  :func:`is_json_object` tells those apart from ``{}``.
    """
    return _parsed(value)
