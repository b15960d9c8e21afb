"""Near duplicates by MinHash with tensored banding, verified on full shingle sets.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold, and form groups over these links.

1. Equal sets are collapsed to one representative each.
2. Each representative gets two small collections of keys made from a few
   minhashes each.  Every pair of one key from either collection is the key of
   one hash table, so 2n keys give n * n tables.
3. A set can only meet others in a table whose two keys it both shares with some
   set, so it enters no other table.  In each table, all rows of a key are
   compared by sketches.  Where a key has too many rows for that, they are all
   taken for candidates, so no pair is passed over.
4. Such candidates connect documents into families.  Sketches are long enough to
   keep documents apart that only share a part, such as a licence text.  Within a
   family, full shingle sets are compared until its exact groups are known: a
   document that belongs to the largest group is never compared with others of
   it, and in a family of many, only sets that share a rare shingle are compared,
   as all similar ones do.  Large families are dealt out in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ship_package
from .shared import key_filter, marked, saved, without_ids
from .words import Shingler, mix, utf8

# Chance of missing a link at the threshold in all tables.
MISS = 1e-4
# Minhashes in a sketch, which holds one bit of each.
SKETCHED = 256
# Rows of a key up to which sketches are compared; more are candidates without that.
COMPARED = 4096
# Sets from which on only those that share a rare shingle are compared.
MANY = 32
# Shingles of documents that one task compares at a time.
BLOCK_SHINGLES = 2_000_000


def table_keys(similarity: float) -> int:
    """Keys in each of the two collections, of two minhashes each."""
    return max(8, math.ceil(math.log(MISS / 2) / math.log(1 - similarity ** 2)))


def differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of that similarity differ, but for a chance of ``MISS / 2``."""
    chance, below = (1 - similarity) / 2, 0.0
    for bits in range(SKETCHED):
        below += math.comb(SKETCHED, bits) * chance ** bits * (1 - chance) ** (SKETCHED - bits)
        if below >= 1 - MISS / 2:
            return bits
    return SKETCHED


def describe(size: int, keys: int) -> Callable:
    """Arrow function: id, set size, hash of the set, its 2 * keys keys and a sketch."""
    factors = (mix(np.arange(1, 4 * keys + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
    # Half as many bits do for a sketch and take a fraction of the time.
    short = (mix(np.arange(1001, 1001 + SKETCHED, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]

    def minhashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
        least = np.full(len(factors), np.iinfo(factors.dtype).max, dtype=factors.dtype)
        for i in range(0, len(shingles), 512):
            np.minimum(least, (shingles[i:i + 512] * factors).min(axis=1), out=least)
        return least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in batches:
            sizes, sets, bands, sketches = [], [], [], []
            for text, doc in zip(utf8(batch.column(1)), batch.column(0).to_pylist()):
                shingles = shingler.shingles(text)
                sizes.append(len(shingles))
                if doc is None or not len(shingles):
                    sets.append(None), bands.append(None), sketches.append(None)
                    continue
                least = minhashes(shingles, factors)
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(mix(least[0::2] + mix(least[1::2])).view(np.int64))
                bits = mix(minhashes(shingles.astype(np.uint32), short).astype(np.uint64)) >> np.uint64(63)
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_hash", "keys", "sketch"])
    return run


def least_labels(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of an edge list and the least node each is connected to."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def candidate_links(rows: np.ndarray, differing: int) -> np.ndarray:
    """Links that connect all documents which share a key and have similar sketches.

    ``rows`` has the columns key, id and sketch, sorted by key.  Documents of a
    key with more than ``COMPARED`` rows are all connected.
    """
    key, doc, sketch = rows[0], rows[1], rows[2:].view(np.uint64)
    everything = np.arange(len(key))
    first, end = np.searchsorted(key, key), np.searchsorted(key, key, "right")
    many = end - first > COMPARED
    group, at, found, step = np.where(many, first, everything), everything[~many], [], 0
    while len(at):
        step += 1
        at = at[at + step < end[at]]
        apart = at[group[at] != group[at + step]]
        like = apart[np.bitwise_count(sketch[:, apart] ^ sketch[:, apart + step]).sum(axis=0) <= differing]
        found.append(np.stack([like, like + step]))
        if not len(at) or step & (step - 1) == 0 or sum(f.shape[1] for f in found) > len(key):
            left, right = np.concatenate(found, axis=1)
            group = least_labels(np.concatenate([everything, left]), np.concatenate([group, right]))[1]
            found = []
    linked = group != everything
    return np.stack([doc[linked], doc[group[linked]]], axis=1)


def alike_in_tables(differing: int) -> Callable:
    """Arrow function: candidate links among table rows sorted by key, reduced to one per document and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, last = [np.empty((0, 2), dtype=np.int64)], None
        for batch in filter(len, batches):
            rows = np.stack([c.to_numpy() for c in batch.columns])
            rows = rows if last is None else np.concatenate([last, rows], axis=1)
            # The last key may go on in the next batch.
            start = np.searchsorted(rows[0], rows[0, -1:])[0]
            found.append(candidate_links(rows[:, :start], differing))
            last = rows[:, start:]
            if last.shape[1] > COMPARED:
                found.append(candidate_links(last, differing))
                last = last[:, :COMPARED + 1]
            if sum(map(len, found)) > 1_000_000:
                found = [np.stack(least_labels(*np.concatenate(found).T), axis=1)]
        if last is not None:
            found.append(candidate_links(last, differing))
        nodes, roots = least_labels(*np.concatenate(found).T)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["a", "b"])
    return run


def sharing_rare(flat: np.ndarray, uses: np.ndarray, sizes: np.ndarray, percent: int) -> Callable:
    """Function from a set's number to all sets that share one of its rarest shingles.

    Similar sets have ``percent`` of either's shingles in common, so they meet
    among the rarest ones that exceed the rest by one.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ordered = flat[np.lexsort((flat, uses[flat], owner))]
    counts = sizes + percent * -sizes // 100 + 1
    rare = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(counts, sizes)
    ordered, owner = ordered[rare], owner[rare]
    ends = np.cumsum(np.bincount(owner, minlength=len(sizes)))
    by_shingle = np.argsort(ordered, kind="stable")
    bounds, holders = np.searchsorted(ordered[by_shingle], np.arange(len(uses) + 1)), owner[by_shingle]

    def sharing(one: int) -> np.ndarray:
        own = ordered[ends[one - 1] if one else 0:ends[one]]
        own = own[bounds[own + 1] - bounds[own] > 1]
        return np.unique(np.concatenate([[one], *(holders[bounds[v]:bounds[v + 1]] for v in own)]))
    return sharing


def group_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The group of each set: sets are linked when 100 * |a & b| >= percent * |a | b|.

    Compares one set with those of other groups at a time, taking only sets
    outside the largest group so far; links inside a group cannot change the
    result.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, flat, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    everything = np.arange(len(sets))
    near = sharing_rare(flat, uses, sizes, percent) if len(sets) > MANY else lambda one: everything
    mine = np.zeros(len(values), dtype=np.int32)
    group, waiting = np.arange(len(sets)), np.ones(len(sets), dtype=bool)
    while True:
        open_ = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(open_):
            return group
        one = open_[0]
        waiting[one] = False
        others = near(one)
        others = others[group[others] != group[one]]
        if not len(others):
            continue
        own = flat[starts[one]:starts[one] + sizes[one]]
        mine[own] = 1
        lengths = sizes[others]
        firsts = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat(starts[others] - firsts, lengths)
        common = np.add.reduceat(mine[flat[places]], firsts)
        mine[own] = 0
        linked = others[100 * common >= percent * (lengths + sizes[one] - common)]
        group[np.isin(group, group[linked])] = group[one]


def compare_families(size: int, percent: int) -> Callable:
    """Arrow group function: documents of some families to (id, group) links."""
    def run(table: pa.Table) -> pa.Table:
        shingler = Shingler(size)
        table = table.combine_chunks().sort_by([("family", "ascending"), ("id", "ascending")])
        ids, families = table["id"].to_numpy(), table["family"].to_numpy()
        bounds = np.flatnonzero(np.diff(families, prepend=families[0] - 1, append=families[-1] + 1))
        groups = np.empty(len(ids), dtype=np.int64)
        for start, end in zip(bounds[:-1], bounds[1:]):
            texts = table["text"].slice(start, end - start).combine_chunks()
            own = group_sets([shingler.shingles(t) for t in utf8(texts)], percent)
            least = np.full(len(own), np.iinfo(np.int64).max)
            np.minimum.at(least, own, ids[start:end])
            groups[start:end] = least[own]
        return pa.table({"a": ids, "b": groups})
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least id that links reach, the document's own if it
    has none, and ``kept`` marks the documents that bear it.  Words are split
    at ASCII white space with A-Z in lower case.  A text without words (NULL or
    empty) has no shingles and no links.  A row with a NULL id is never linked
    and stays.  Rows that repeat an id are versions of one document: their
    links count for that id.  Ids are whole numbers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keys = table_keys(percent / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = saved(texts.mapInArrow(
        describe(shingle_words, keys),
        "id LONG, n_shingles LONG, set_hash BINARY, keys ARRAY<LONG>, sketch ARRAY<LONG>"), "shingle-sets")

    sets = saved(described.where("set_hash IS NOT NULL").groupBy("set_hash").agg(
        F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch"),
        F.first("n_shingles").alias("n_shingles")), "distinct-sets")
    families = saved(candidate_families(sets, keys, percent), "families")

    verified = saved(_verified_links(texts, families, sets, shingle_words, percent), "links")
    groups = connected_components(verified, "a", "b")
    roots = saved(sets.select("set_hash", "id").join(
        groups.withColumnRenamed("node", "id"), "id", "left")
        .select("set_hash", F.coalesce("component", "id").alias("component_id")), "set-groups")
    named = described.select("id", "n_shingles", "set_hash")
    return (named.where("set_hash IS NOT NULL").join(roots, "set_hash")
            .select("id", "n_shingles", "component_id")
            .unionByName(named.where("set_hash IS NULL")
                         .select("id", "n_shingles", F.col("id").alias("component_id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def candidate_families(sets: DataFrame, keys: int, percent: int) -> DataFrame:
    """(id, family) of the sets that candidate links connect with others."""
    same_key = Window.partitionBy("place", "key")
    shared = (sets.select("id", F.posexplode("keys").alias("place", "key"))
              .withColumn("holders", F.count(F.lit(1)).over(same_key)).where("holders > 1")
              .groupBy("id").agg(F.collect_set("place").alias("places")))
    tables = (sets.join(shared, "id")
              .withColumn("i", F.explode(F.expr(f"filter(places, p -> p < {keys})")))
              .withColumn("j", F.explode(F.expr(f"filter(places, p -> p >= {keys})"))))
    # Tables with the same first key lie in one task, which then gives a document's links only once.
    rows = (tables.repartition(F.expr("xxhash64(i, keys[i])"))
            .select(F.expr("xxhash64(i, j, keys[i], keys[j])").alias("key"), "id",
                    *(F.col("sketch")[i] for i in range(SKETCHED // 64)))
            .sortWithinPartitions("key"))
    links = rows.mapInArrow(alike_in_tables(differing_bits(percent / 100)), "a LONG, b LONG")
    return connected_components(links, "a", "b").select(
        F.col("node").alias("id"), F.col("component").alias("family"))


def _verified_links(texts: DataFrame, families: DataFrame, sets: DataFrame,
                    shingle_words: int, percent: int) -> DataFrame:
    """(a, b): each family member and a document of its exact group."""
    members = saved(families.join(sets.select("id", "n_shingles"), "id"), "members")
    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    small = max(1, math.ceil((members.agg(F.sum("n_shingles")).first()[0] or 0) / BLOCK_SHINGLES))
    # A large family's documents meet in one task for each pair of its blocks.
    dealt = (members.join(sizes.withColumn("blocks", blocks), "family")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr(
                 "IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> block))")))
             .select("id", "family", F.when(F.col("blocks") == 1, F.concat_ws(
                 "/", F.lit("small"), F.pmod(F.xxhash64("family"), F.lit(small)))).otherwise(
                 F.concat_ws("/", "family", F.least("block", "other"), F.greatest("block", "other")))
                 .alias("task")))
    near = marked(texts, F.col("id"), key_filter(members, "id"), "_near").where("_near")
    return (near.select("id", "text").join(dealt, "id").select("task", "family", "id", "text")
            .groupBy("task").applyInArrow(compare_families(shingle_words, percent), "a LONG, b LONG"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the least id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, percent)
    return without_ids(docs, groups.where(~F.col("kept")), id_col)
