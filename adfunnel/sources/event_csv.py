"""Raw events as headed CSV files that keep every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_ROWS = 1_000_000  # lines may break inside a field, so one task reads a whole file
FORMAT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EMPTY = "\x00empty\x00"  # what the reader gives for "" until it is told from a missing value; never in a file


def write_event_csv(events: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write headed UTF-8 CSV files: quotes doubled, a missing value as nothing, an empty text as ``""``."""
    events.write.options(**FORMAT).option("maxRecordsPerFile", file_rows).csv(path)


def read_event_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of :func:`write_event_csv`; a line that does not fit the schema is an error."""
    rows = spark.read.schema(schema).options(**FORMAT).option("multiLine", "true").option("emptyValue", EMPTY).option("mode", "FAILFAST").csv(path)
    return rows.select(*[F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name) for f in schema.fields])
