"""Top-k per group with ties at the cut kept, without one task per group.

``rank = 1 + number of rows of the group with a strictly larger value``.  A row
whose rank is at most k is also within the top k of any subset of its group
that contains it.  So rows are first ranked inside salted sub-groups (a hash of
the row key), the survivors of every sub-group are pooled, and ranked again
per group.  The second window only ever sees ``buckets * k`` rows (plus ties)
per group, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: list[str], key_cols: list[str],
                    value_col: str, k: int, buckets: int = 32,
                    rank_col: str = "rank") -> DataFrame:
    """Keep rows whose rank by ``value_col`` (descending) within ``group_cols`` is <= k."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(value_col).desc())
    survivors = (
        df.withColumn("_bucket", salt)
        .withColumn("_local_rank", F.rank().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank", "_bucket")
    )
    final = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return (survivors.withColumn(rank_col, F.rank().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
