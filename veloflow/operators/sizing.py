"""Broadcast only what is proven small.

A side is broadcast when its measured size is within a limit in bytes;
otherwise it is returned unchanged and the join shuffles.  Measuring is one
extra job over the (small) side only; a side that is costly to compute should
be saved first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES = 128 << 20
# Memory of a value besides its text: the value or its offset and length, and its share of the row.
VALUE_BYTES = 16


def size_in_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` (plain columns only) take."""
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields
            if isinstance(f.dataType, T.StringType)]
    row = sum(text, F.lit(VALUE_BYTES * len(df.columns)))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if ``df`` takes at most ``max_bytes``, else ``df``."""
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df
