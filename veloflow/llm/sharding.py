"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns many points of a hash ring.  The ring is cut into equal arcs,
and an arc belongs to the shard whose point comes next clockwise, so one more
shard takes over arcs and leaves the others' owners alone.  Shards have room for equal numbers of
documents (one more where they do not divide evenly); an arc whose shard is
full passes the rest clockwise to the next shard with room.  How many
documents of an arc go where follows from the counts per arc alone, a table
whose size is fixed by the ring and not by the data.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARCS = 4096
POINTS_PER_SHARD = 64
# Each arc is ranked in this many parts, so that rows sharing one key are spread.
PARTS_PER_ARC = 16


def ring_owners(shards: int) -> list[int]:
    """The owning shard of each arc: that of the next point clockwise."""
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{i}".encode(), digest_size=8).digest(), "big"), shard)
        for shard in range(shards) for i in range(POINTS_PER_SHARD))
    starts = [spot for spot, _ in points]
    width = 2 ** 64 // ARCS
    return [points[bisect.bisect_left(starts, arc * width) % len(points)][1] for arc in range(ARCS)]


def fill(owners: list[int], counts: dict[tuple[int, int], int],
         shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each part of each arc go.

    Returns (arc, part, first rank, end rank, shard, first slot).  All arcs
    first fill their own shard in ring order, then what is left over moves
    clockwise to the next shard that has room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, placed, left = [0] * shards, [], []

    def place(arc: int, part: int, rank: int, end: int, shard: int) -> int:
        taken = min(end - rank, room[shard] - used[shard])
        if taken:
            placed.append((arc, part, rank, rank + taken, shard, used[shard]))
            used[shard] += taken
        return rank + taken

    for (arc, part), n in sorted(counts.items()):
        rank = place(arc, part, 0, n, owners[arc])
        if rank < n:
            left.append((arc, part, rank, n))
    # Among many shards some own no arc; they come after the last arc, so that their room is found too.
    ring = owners + sorted(set(range(shards)) - set(owners))
    # The next place that may have room; full shards are passed over once, not for every arc.
    following = [(step + 1) % len(ring) for step in range(len(ring))]
    for arc, part, rank, n in left:
        step = following[arc]
        while rank < n:
            full = []
            while used[ring[step]] == room[ring[step]]:
                full.append(step)
                step = following[step]
            for passed in full:
                following[passed] = step
            rank = place(arc, part, rank, n, ring[step])
    return placed


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot (gapless from 0 in each shard).

    Shards differ by one document at most.  ``size`` is the text's UTF-8 length
    plus 16 bytes of record overhead; a NULL text has length 0.  A NULL id is a
    key like any other, and repeated rows each get a slot.
    """
    spark = docs.sparkSession
    owners = ring_owners(shards)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"),
                       (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    spot = F.xxhash64(F.col("_id").cast("string"))
    rows = (rows.withColumn("_spot", spot)
            .withColumn("_arc", F.pmod("_spot", F.lit(ARCS)).cast("int"))
            .withColumn("_part", F.pmod(F.xxhash64("_spot", "text_crc32", "size"),
                                        F.lit(PARTS_PER_ARC)).cast("int")))
    counts = {(r["_arc"], r["_part"]): r["count"] for r in rows.groupBy("_arc", "_part").count().collect()}
    places = spark.createDataFrame(
        fill(owners, counts, shards),
        "_arc INT, _part INT, _from LONG, _to LONG, shard INT, _slot LONG")
    order = Window.partitionBy("_arc", "_part").orderBy("_spot", "_id", "text_crc32", "size")
    ranked = rows.withColumn("_rank", F.row_number().over(order) - 1)
    return (ranked.join(F.broadcast(places), ["_arc", "_part"])
            .where("_rank >= _from AND _rank < _to")
            .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot")))
