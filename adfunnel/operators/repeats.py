"""Narrowing exact duplicate searches with a hash pass.

Rows whose 64-bit hash occurs once cannot equal any other row, so an exact
grouping only needs the rows whose hash repeats.  One narrow aggregate over
the hashes tells how many hashes repeat and how many rows carry them; the
rows are filtered (broadcast semi-join on the repeated hashes) only when
those hashes are provably few and the filter removes at least half the
rows.  Otherwise the exact grouping sees every row.  Either way the result
is exact: the hash only decides which rows can be skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.dimensions import BROADCAST_MAX_ROWS


def rows_with_repeated_hash(df: DataFrame, digest: Column, max_hashes: int = BROADCAST_MAX_ROWS,
                            max_share: float = 0.5) -> DataFrame:
    """``df`` limited to rows whose ``digest`` occurs more than once, when that pays off; else ``df``."""
    counts = df.select(digest.alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    summary = counts.agg(F.count_if(F.col("n") > 1).alias("hashes"),
                         F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("rows"),
                         F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    if summary["hashes"] > max_hashes or summary["rows"] > max_share * summary["total"]:
        return df
    repeated = counts.where(F.col("n") > 1).select("h")
    return df.withColumn("h", digest).join(F.broadcast(repeated), "h", "left_semi").drop("h")
