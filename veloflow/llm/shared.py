"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import session_conf, work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bits of a key filter; its table has one row per 64 bits, so at most 2**18 rows (4 MB).
FILTER_BITS = 1 << 24

# Data that a task hands to Python at once.  Spark and the Python worker each hold several copies of it.
BATCH_BYTES = 4 << 20
# Texts that are worked on at once where a step needs memory for each of their words.
ROWS_AT_ONCE = 512


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    This cuts the lineage, so a lost executor repeats no finished step, and it
    keeps a join on the saved rows free to split hot keys.  Python steps get
    their rows in small batches.
    """
    path = work_dir(df.sparkSession, name)
    with session_conf(df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A bit table of fixed size that marks every value of ``key``.

    Values that are absent may be marked too (by a shared bit), values that
    are present always are.  It is small enough to broadcast whatever the
    number of keys.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    return (keys.where(F.col(key).isNotNull())
            .groupBy((F.shiftright(bit, 6)).alias("_word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, CAST(pmod(xxhash64(`{key}`), 64) AS INT)))")
                 .alias("_bits")))


def marked(df: DataFrame, key: Column, bits: DataFrame, name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: whether ``bits`` marks the row's ``key``."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    with_bits = df.withColumn("_word", F.shiftright(bit, 6)).withColumn(
        "_at", F.pmod(bit, F.lit(64)).cast("int"))
    hit = F.coalesce(F.expr("bit_get(_bits, _at) = 1"), F.lit(False)) & key.isNotNull()
    return (with_bits.join(F.broadcast(bits), "_word", "left").withColumn(name, hit)
            .drop("_word", "_at", "_bits"))


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped`` (one column of that name).

    Only rows that a key filter marks are shuffled for the exact comparison;
    all others pass in place.
    """
    dropped = saved(dropped.select(id_col).where(F.col(id_col).isNotNull()).distinct(), "dropped")
    rows = marked(docs, F.col(id_col), key_filter(dropped, id_col), "_marked")
    return (rows.where(~F.col("_marked"))
            .unionByName(rows.where("_marked").join(dropped, id_col, "left_anti"))
            .select(*docs.columns))
