"""Made-up documents that share a part, such as a licence text, without being near duplicates."""

import random

import numpy as np
from pyspark.sql import functions as F

from veloflow.llm import near_dedup


def test_documents_that_share_a_part_form_no_family(spark):
    draw = random.Random(1)
    words = lambda n: " ".join(f"w{draw.randrange(10 ** 9)}" for _ in range(n))
    shared = words(115)
    # The shared part makes any two of them 40 % alike; the last document is a near copy of the first.
    texts = [f"{words(85)} {shared}" for _ in range(1000)]
    texts.append(texts[0].replace(" ", " new ", 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "id LONG, text STRING")
    keys = near_dedup.table_keys(0.8)
    near_dedup.ship_package(spark)
    sets = docs.mapInArrow(near_dedup.describe(5, keys), "id LONG, n_shingles LONG, set_hash BINARY, "
                           "keys ARRAY<LONG>, sketch ARRAY<LONG>").checkpoint()
    families = near_dedup.candidate_families(sets, keys, 80).groupBy("family").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).collect()
    assert [0, 1000] in [r["ids"] for r in families]
    assert max(len(r["ids"]) for r in families) <= 5


def test_every_row_of_a_key_is_compared(spark):
    # Made-up sets that share the keys of one table only; the first and the last have equal sketches.
    draw = random.Random(2)
    sets = []
    for i in range(10):
        keys = [draw.randrange(10 ** 15) for _ in range(16)]
        keys[0], keys[1], keys[8] = 1, i, 2
        sets.append((i, keys, [draw.getrandbits(63) for _ in range(4)]))
    sets[9][2][:] = sets[0][2]
    found = near_dedup.candidate_families(
        spark.createDataFrame(sets, "id LONG, keys ARRAY<LONG>, sketch ARRAY<LONG>"), 8, 85)
    assert sorted(map(tuple, found.select("id", "family").collect())) == [(0, 0), (9, 0)]


def test_a_key_of_very_many_rows_drops_none():
    rows = np.random.default_rng(3).integers(0, 1 << 62, (6, near_dedup.COMPARED + 2))
    rows[0, 1:], rows[0, 0], rows[1] = 7, 5, np.arange(rows.shape[1])
    links = near_dedup.candidate_links(rows, 40)
    assert links.tolist() == [[i, 1] for i in range(2, rows.shape[1])]
