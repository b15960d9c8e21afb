"""Exact duplicates by progressive refinement.

Texts are equal when identical after lower-casing A-Z.  Documents are compared
by text length first, then by a hash of the beginning, and a hash of the whole
text is taken only where both agree with another document's.  Everything runs
as DataFrame functions; no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import ascii_lower, key_filter, marked, saved, without_ids


def _shared_values(rows: DataFrame, key: str) -> DataFrame:
    """A key filter of the values of ``key`` that more than one row has."""
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return key_filter(repeated, key)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 256) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the one with the largest id stays.  A NULL text counts as
    empty.  Rows that repeat an id and a text are copies of one document:
    ``group_size`` counts them all, and each is reported as kept if its id is
    ``keep_id``.  A NULL id loses to any other.  An empty table gives an empty
    result.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = rows.withColumn("_length", F.octet_length(text).cast("long"))
    rows = marked(rows, F.col("_length"), _shared_values(rows, "_length"), "_same_length")
    start = F.when(F.col("_same_length"), F.xxhash64(
        "_length", ascii_lower(F.substring(text, 1, prefix_chars))))
    rows = rows.withColumn("_start", start)
    starts = _shared_values(rows.where("_start IS NOT NULL"), "_start")
    rows = marked(rows, F.col("_start"), starts, "_same_start")
    whole = F.when(F.col("_same_start"), F.sha2(ascii_lower(text), 256))
    found = saved(rows.select("_id", whole.alias("_whole")), "text-hashes")

    groups = saved(found.where("_whole IS NOT NULL").groupBy("_whole")
                   .agg(F.count(F.lit(1)).alias("group_size"), F.max("_id").alias("keep_id"))
                   .where("group_size > 1"), "equal-texts")
    compared = (found.where("_whole IS NOT NULL").join(groups, "_whole", "left")
                .select("_id", F.when(F.col("group_size").isNull(), F.col("_id"))
                        .otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).alias("group_size")))
    alone = found.where("_whole IS NULL").select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return compared.unionByName(alone).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts.

    Rows that repeat both id and text leave one row.
    """
    groups = saved(duplicate_groups(docs, id_col, text_col), "duplicate-groups")
    left = without_ids(docs, groups.where(~F.col("kept")), id_col)
    repeated = groups.where("kept").groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rows = marked(left, F.col(id_col), key_filter(repeated, id_col), "_repeated")
    return (rows.where(~F.col("_repeated"))
            .unionByName(rows.where("_repeated").dropDuplicates([id_col, text_col]))
            .select(*docs.columns))
