"""Each query over a small folder of odd, made-up texts, against plain Python over all rows."""

import base64
import hashlib
import itertools
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from veloflow.llm import queries

PASSAGE = " ".join(f"fact{i}" for i in range(14))
LONG = " ".join(f"word{i}" for i in range(150))
OTHER = " ".join(f"term{i}" for i in range(90))
# Made-up texts with made-up credentials; positions count as ids, times three less four.
TEXTS = [
    None, "", " \t\n", "one", "One", "ONE", "Éa b", "éa b", "two words", "x.y", LONG, LONG.upper(), LONG, LONG + " end",
    LONG.replace("word70 ", "new "), LONG.replace("word70 ", "new ").replace("word20 ", "old "), OTHER, OTHER + "\n",
    f"Before {PASSAGE.replace(' ', ', ')} after", PASSAGE, PASSAGE[:40], "no " * 700, "a" * 3000,
    "é PassWord = 'abcdefghijkl' token:short api_key=0123456789abcdef0123", "AKIA" + "Z9" * 9 + " secret=" + "deadbeef" * 3,
    "token: secret: abcdefghijklmnop", "日本語 \U0001F600 <|endoftext|>", "a b a b",
]
ITEMS = [(10, PASSAGE), (9, PASSAGE + " more"), (2, "ONE"), (7, None), (7, "..."), (3, "two, words"), (None, "x y")]
DOCS = {3 * i - 4: text for i, text in enumerate(TEXTS)}
CLASHING = ("n_words", "kept", "size", "spans", "shard", "group_size", "length", "ids", "hits", "score", "Text_")


def write(spark, folder, name, rows, schema):
    df = spark.createDataFrame(rows, schema)
    for column in CLASHING:
        df = df.selectExpr("*", f"'clash' AS {column}")
    df.write.parquet(f"{folder}/{name}.parquet")


def tables(spark, folder, texts):
    write(spark, folder, "documents", list(texts.items()), "doc_id LONG, text STRING")
    write(spark, folder, "benchmark", ITEMS, "item_id LONG, text STRING")
    write(spark, folder, "pages", [(i, f"http://example.org/{i}", t) for i, t in texts.items()],
          "page_id LONG, url STRING, html STRING")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return tables(spark, tmp_path_factory.mktemp("corpus"), DOCS)


def rows(df, key="doc_id"):
    found = [r.asDict() for r in df.collect()]
    assert sorted(r[key] for r in found) == sorted(DOCS)
    return {r[key]: r for r in found}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def has(row, **want):
    assert {k: row[k] for k in want} == want


def test_benchmark_leaks(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    for i, row in rows(queries.benchmark_leaks(spark, folder)).items():
        own, hit, items = words(DOCS[i]), set(), set()
        for item, text in ITEMS:
            theirs = words(text)
            size = min(10, len(theirs))
            windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
            for k in range(len(own)):
                if size and tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items.add(item)
        ids = sorted(str(item) for item in items if item is not None)
        has(row, n_words=len(own), n_hit=len(hit), contaminated=bool(hit))
        if None not in items:
            has(row, n_items=len(ids), items_sha256=sha(",".join(ids)))


def test_duplicate_texts(spark, folder):
    groups = defaultdict(list)
    for i, text in DOCS.items():
        groups[lower(text)].append(i)
    for i, row in rows(queries.duplicate_texts(spark, folder)).items():
        group = groups[lower(DOCS[i])]
        has(row, keep_id=max(group), group_size=len(group), kept=i == max(group), text_sha256=sha(lower(DOCS[i])))


def test_secret_spans(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
    for i, row in rows(queries.secret_spans(spark, folder)).items():
        text = DOCS[i] or ""
        kinds = {"assign": [m.span() for m in assign.finditer(text) if len(m[2]) >= 12],
                 "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
                 "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]}
        spans = sorted((start, order, f"{kind}:{start}:{end}") for order, (kind, found) in enumerate(kinds.items())
                       for start, end in found)
        base = [s[2] for s in spans]
        has(row, **{f"n_{kind}": len(found) for kind, found in kinds.items()}, base_sha256=sha(",".join(base)))
        assert set(base) <= set(row["spans"].split(",")) | {""}


def test_near_duplicates(spark, folder):
    sets = {}
    for i, text in DOCS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    least = {i: i for i in DOCS}
    for _ in DOCS:
        for a, b in itertools.combinations(DOCS, 2):
            if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    for i, row in rows(queries.near_duplicates(spark, folder)).items():
        has(row, n_shingles=len(sets[i]), component_id=least[i], kept=i == least[i])


def test_balanced_shards(spark, folder):
    found = rows(queries.balanced_shards(spark, folder))
    slots = defaultdict(list)
    for i, row in found.items():
        data = (DOCS[i] or "").encode()
        has(row, size=len(data) + 16, text_crc32=zlib.crc32(data), law="rows", grown_shard=None)
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) and len(s) <= 1 for s in slots.values()) and max(slots) < 40


def test_tokens_and_pieces(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in DOCS.items()}
    for i, row in rows(queries.document_tokens(spark, folder)).items():
        has(row, n_bytes=len((DOCS[i] or "").encode()), n_tokens=len(ids[i]), over_limit=len(ids[i]) > 1024)
    pieces = sorted(queries.packed_pieces(spark, folder).collect(), key=lambda r: (r["doc_id"], r["start"]))
    reached, places = Counter(), defaultdict(list)
    for p in pieces:
        own = [*ids[p["doc_id"]], 0]
        part = own[p["start"]:p["start"] + p["length"]]
        assert p["start"] == reached[p["doc_id"]] and p["length"] == len(part) > 0 and p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        reached[p["doc_id"]] += len(part)
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    assert reached == {i: len(own) + 1 for i, own in ids.items()}
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_archived_pages(spark, folder):
    last = {}
    for i, text in DOCS.items():
        last[text or ""] = max(i, last.get(text or "", i))
    for i, row in rows(queries.archived_pages(spark, folder), "page_id").items():
        data, kept = (DOCS[i] or "").encode(), last[DOCS[i] or ""]
        has(row, payload_bytes=len(data), payload_digest=base64.b32encode(hashlib.sha1(data).digest()).decode(),
            record_type="response" if i == kept else "revisit", refers_to=None if i == kept else kept)


def test_word_token_ids(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for i, row in rows(queries.word_token_ids(spark, folder)).items():
        ids = tokenizer.encode(DOCS[i] or "", add_special_tokens=False).ids
        has(row, n_tokens=len(ids), ids_sha256=sha(struct.pack(f"<{len(ids)}I", *ids)),
            decoded_sha256=sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_empty_tables(spark, tmp_path):
    empty = tables(spark, tmp_path, {})
    for query in (queries.benchmark_leaks, queries.surrogate_texts, queries.duplicate_texts, queries.secret_spans,
                  queries.near_duplicates, queries.balanced_shards, queries.document_tokens, queries.packed_pieces,
                  queries.archived_pages, queries.word_token_ids):
        assert query(spark, empty).count() == 0, query.__name__


def test_what_the_pipeline_stages_remove(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def kept(stage):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        return {r["doc_id"] for r in left.select("doc_id").collect()}

    at = {i: 3 * i - 4 for i in range(len(TEXTS))}
    groups = {lower(t): i for i, t in DOCS.items()}
    assert kept(corpus_pipeline.drop_copies) == set(groups.values())
    leaks = {r["doc_id"] for r in queries.benchmark_leaks(spark, folder).where("contaminated").collect()}
    assert kept(corpus_pipeline.drop_benchmark_leaks) == set(DOCS) - leaks
    near = kept(corpus_pipeline.drop_near_copies)
    assert len(near & {at[i] for i in range(10, 16)}) == 1 and len(near & {at[16], at[17]}) == 1
    assert {at[i] for i in (0, 1, 2, 8, 9, 21, 22, 23, 24)} <= near
