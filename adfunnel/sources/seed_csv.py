"""Headed CSV extracts of entity tables, loaded under a declared schema by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schemas import entity_schema


def load_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV with a header and match columns by name, not position.

    Quotes inside fields are doubled, fields may hold commas, quotes and line
    breaks, and lines may end in CRLF (a CRLF inside a field then reads as LF).  A column missing from the file is
    null; non-text columns are read with ``try_cast`` so bad values become null.
    Records may span lines, so each file is parsed by one task: give large
    extracts as several files (``path`` may be a folder or a glob).
    """
    raw = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
           .option("mode", "PERMISSIVE").option("encoding", "UTF-8").csv(path))
    present = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.col(f"`{name}`").alias(field.name))
        else:
            cols.append(F.trim(F.col(f"`{name}`")).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_entity_csvs(spark: SparkSession, extracts: dict[str, str], target: str) -> None:
    """Load extracts, given as table name and path, and write each table under its declared schema to ``target/<table>``."""
    for table, path in extracts.items():
        load_seed_csv(spark, path, entity_schema(table)).write.parquet(f"{target}/{table}")


def entity_values(spark: SparkSession, target: str, tables: list[str]) -> DataFrame:
    """The text values of loaded tables, one row per table, id and column; empty text as null.

    Tables of any columns can so be compared with their sources in one go.
    """
    def of(table: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.nullif(f.name, F.lit("")).alias("value"))
                           for f in entity_schema(table).fields if f.name != "id"])
        return (spark.read.schema(entity_schema(table)).parquet(f"{target}/{table}")
                .select(F.lit(table).alias("table_name"), "id", F.inline(values)))
    return reduce(DataFrame.unionAll, map(of, tables))
