"""Deduplication and the insert-only merge on ``ride_id``.

Rules of the merge:

* a batch is first reduced to distinct rows over the 13 trip columns (NULL
  equals NULL); rows sharing a ride id but differing anywhere all stay;
* a batch row is inserted when its ride id equals no ride id already in the
  table; NULL never equals anything, so NULL-id rows are always inserted;
* existing rows are never updated or deleted.

When staged files are merged one at a time in file-name order, a ride id is
inserted from the first file that delivers it only.  That equals one pass
that keeps, for every id absent from the table, the distinct rows of its
least file name (``first_delivery``); NULL ids bypass the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import TRIP_COLUMNS, started_date
from ..session import saved
from .sizing import BROADCAST_BYTES, bounded_broadcast


def distinct_rows(trips: DataFrame) -> DataFrame:
    """Whole-row distinct over the 13 trip columns (NULLs equal)."""
    return trips.select(*TRIP_COLUMNS).distinct()


def distinct_rows_per_file(staged: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Whole-row distinct within each staged file; equal rows of two files both stay."""
    return staged.select(*TRIP_COLUMNS, file_col).distinct()


def existing_ids(table: DataFrame, batch: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Ride ids of ``batch`` that already occur in ``table``.

    The batch's distinct ids are usually far fewer than the table's rows, so
    when they are small enough they are broadcast and the table's ``ride_id``
    column is semi-joined against them without being shuffled.  Otherwise
    both sides are shuffled on ``ride_id``.
    """
    ids = saved(batch.where(F.col("ride_id").isNotNull()).select("ride_id").distinct(), "batch-ids")
    known = table.select("ride_id").where(F.col("ride_id").isNotNull())
    return known.join(bounded_broadcast(ids, max_bytes), "ride_id", "left_semi").distinct()


def without_rides(rows: DataFrame, ids: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Rows whose ride id is not among ``ids``; NULL ids always stay.

    NULL ids may be many: a second key spreads them over all tasks, and
    differs from that of every id they could be compared with.
    """
    spread = F.when(F.col("ride_id").isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(4096)) + 1)
    known = saved(ids.select("ride_id", F.lit(0).cast("long").alias("_spread")), "known-ids")
    return (rows.withColumn("_spread", F.coalesce(spread, F.lit(0).cast("long")))
            .join(bounded_broadcast(known, max_bytes), ["ride_id", "_spread"], "left_anti").select(*rows.columns))


def insert_only_merge(table: DataFrame, batch: DataFrame,
                      max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Distinct batch rows whose ride id is not in ``table``, with ``started_date``."""
    new = without_rides(distinct_rows(batch), existing_ids(table, batch, max_bytes), max_bytes)
    return new.select(*TRIP_COLUMNS, started_date().alias("started_date"))


def first_delivery(staged: DataFrame, table: DataFrame | None = None,
                   file_col: str = "source_file",
                   max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Rows inserted when staged files merge one at a time in file-name order.

    Returns the distinct rows per file (13 trip columns and ``file_col``) that
    the sequential merge inserts: NULL-id rows always; other rows only from the
    least file that carries their id, and only if ``table`` lacks the id.
    The distinct rows are computed once and saved.  The least file per id comes
    from a hash aggregate (combined map-side), and the NULL ids never enter a
    keyed shuffle.
    """
    rows = saved(distinct_rows_per_file(staged, file_col), "distinct-rows")
    keyed = rows.where(F.col("ride_id").isNotNull())
    first = keyed.groupBy("ride_id").agg(F.min(file_col).alias("_first"))
    if table is not None:
        first = without_rides(first, existing_ids(table, rows, max_bytes), max_bytes)
    chosen = keyed.join(first, "ride_id").where(F.col(file_col) == F.col("_first"))
    unkeyed = rows.where(F.col("ride_id").isNull())
    return chosen.select(*TRIP_COLUMNS, file_col).unionByName(unkeyed.select(*TRIP_COLUMNS, file_col))


def load_reconciliation(rides: DataFrame, history: DataFrame) -> DataFrame:
    """Per staged file: rows, distinct rows, inserted, skipped as known, NULL ids inserted.

    One whole-row count per file gives both the raw and the distinct row
    counts; it is saved and feeds the first-delivery rule.
    """
    counted = saved(rides.groupBy(*TRIP_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_n")),
                    "counted-rows")
    per_file = counted.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    ids = counted.where(F.col("ride_id").isNotNull())
    first = ids.groupBy("ride_id").agg(F.min("source_file").alias("source_file"))
    first = without_rides(first, existing_ids(history, ids))
    inserted = (ids.select("ride_id", "source_file").join(first, ["ride_id", "source_file"], "left_semi")
                .unionByName(counted.where(F.col("ride_id").isNull()).select("ride_id", "source_file")))
    ins = (inserted.groupBy("source_file")
           .agg(F.count(F.lit(1)).alias("inserted"),
                F.count(F.when(F.col("ride_id").isNull(), 1)).alias("null_id_inserted")))
    out = per_file.join(ins, "source_file", "left")
    inserted = F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint")
    return out.select("source_file", "rows", "distinct_rows", inserted.alias("inserted"),
                      (F.col("distinct_rows") - inserted).alias("skipped_existing"),
                      F.coalesce(F.col("null_id_inserted"), F.lit(0)).cast("bigint")
                      .alias("null_id_inserted"))


_COLS = ", ".join(TRIP_COLUMNS)

DISTINCT_STAGED_ROWS_SQL = f"SELECT DISTINCT {_COLS}, source_file FROM rides"

MERGE_NEW_RIDES_SQL = f"""
SELECT {_COLS}, CAST(started_at AS DATE) AS started_date
FROM (SELECT DISTINCT {_COLS} FROM rides) s
WHERE NOT EXISTS (SELECT 1 FROM ride_history h WHERE h.ride_id = s.ride_id)
"""

LOAD_RECONCILIATION_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS}, source_file FROM rides),
f AS (SELECT ride_id, min(source_file) AS first_file FROM d WHERE ride_id IS NOT NULL GROUP BY 1),
ins AS (
  SELECT d.source_file, d.ride_id FROM d
  WHERE d.ride_id IS NULL
     OR (d.source_file = (SELECT first_file FROM f WHERE f.ride_id = d.ride_id)
         AND NOT EXISTS (SELECT 1 FROM ride_history h WHERE h.ride_id = d.ride_id))),
r AS (SELECT source_file, count(*) AS rows FROM rides GROUP BY 1),
dn AS (SELECT source_file, count(*) AS distinct_rows FROM d GROUP BY 1),
i AS (SELECT source_file, count(*) AS inserted, count(*) FILTER (WHERE ride_id IS NULL) AS null_id_inserted
      FROM ins GROUP BY 1)
SELECT r.source_file, r.rows, dn.distinct_rows, coalesce(i.inserted, 0) AS inserted,
       dn.distinct_rows - coalesce(i.inserted, 0) AS skipped_existing,
       coalesce(i.null_id_inserted, 0) AS null_id_inserted
FROM r JOIN dn USING (source_file) LEFT JOIN i USING (source_file)
"""

UPSERT_LATEST_RIDES_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS}, source_file FROM rides),
l AS (SELECT ride_id, max(source_file) AS latest FROM d WHERE ride_id IS NOT NULL GROUP BY 1)
SELECT {_COLS}, CAST(started_at AS DATE) AS started_date FROM ride_history h
WHERE h.ride_id IS NULL OR h.ride_id NOT IN (SELECT ride_id FROM l)
UNION ALL
SELECT {_COLS}, CAST(started_at AS DATE) FROM d
WHERE d.ride_id IS NULL OR d.source_file = (SELECT latest FROM l WHERE l.ride_id = d.ride_id)
"""
