"""Personal data replaced by keyed surrogates of the same type and format.

E-mail addresses, phone numbers, card numbers, IPv4 addresses and names after
a title are found in place, and so are other mentions of the parts of such a
name in the same text.  A surrogate is a keyed permutation of the
original among all strings of its format: digits stay digits, vowels vowels,
capitals capitals, in the same script, with separators, titles and the ending
that carries a name's gender kept.  Each part of a name is permuted by itself,
so "Anna Berg" and "Mrs. Berg" stay one person.  A permutation gives equal originals equal
surrogates and different originals different ones, in every document and on
every executor, without a shared table; ``surrogate_collisions`` checks that.
"""

from __future__ import annotations

import hashlib
import ipaddress
import math
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

ENTITY = regex.compile(r"""
    (?<![\w.%+-])(?P<email>[\w.%+-]++@[\w-]+(?:\.[\w-]+)+)
  | (?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)
  | (?<![\w.])(?P<card>\d(?:[ -]?\d){12,18})(?![\w]|\.\d)
  | (?<![\w.])(?P<phone>\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{1,4})
      # After a space, no IP address begins, and a number of 11 digits is complete.
      (?:[.-]?\d{2,4}|[ ](?!(?:\d{1,3}\.){3}\d)(?<!\+(?:[ .()-]{0,3}\d){11,15}[ ])\d{2,4}){2,4}
      |\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)
  | (?:(?<!\w)(?:Mr|Mrs|Ms|Miss|Mme|Mlle|Herr|Frau|Señora?|Sra?|Dr|Prof|Г-н|Г-жа|Господин|Госпожа)\.?[ ])
    (?P<name>\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2})
""", regex.VERBOSE)
# Words that can be a part of a name.
MENTION = regex.compile(r"(?<!\w)\p{Lu}\p{L}+(?!\w)")
# Only texts with one of these can hold an entity.
HINT = regex.compile(r"@|\d[\d.() -]{6}|\b(?:M|Herr|Frau|Se|Sr|Dr|Prof|Г)\S{0,7} \p{Lu}")

# Letters that may replace each other, by script and kind.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "äöü", "àèìòù", "âêîôû",
             "ãõåæøœëïýÿ", "ąęėįųůűőāēīōū", "ñçłśźżćńšžčřďťňğşțșľ",
             "аеиоуэюя", "бвгджзклмнпрстфхцчшщ", "ёыіїєў", "йґђћќѓџњљј", "ъь",
             "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ")
# Characters permuted at once.
PIECE = 256
PLACE = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}


def other_alphabets() -> list[str]:
    """All other letters and digits, by the script and kind that their Unicode names begin with."""
    groups = defaultdict(list)
    for c in map(chr, range(128, 1 << 16)):
        kind = unicodedata.category(c)
        if c not in PLACE and (kind in ("Lo", "Nd") or kind == "Ll" and c.upper().lower() == c != c.upper()):
            groups[kind, *unicodedata.name(c).split()[:2]].append(c)
    return ["".join(group) for group in groups.values()]


PLACE |= {c: (alphabet, i) for alphabet in other_alphabets() for i, c in enumerate(alphabet)}


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1, or its inverse: a Feistel network, repeated until it lands inside."""
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    mask = (1 << half) - 1
    while True:
        left, right = (value & mask, value >> half) if back else (value >> half, value & mask)
        for step in reversed(range(6)) if back else range(6):
            seal = hashlib.shake_256(b"%x/%x/%x/%x/" % (len(key), size, step, right) + key).digest(half // 8 + 1)
            left, right = right, left ^ int.from_bytes(seal, "big") & mask
        value = right << half | left if back else left << half | right
        if value < size:
            return value


def same_format(text: str, key: bytes) -> str:
    """Permute ``text`` among the strings with the same kind of character at each place.

    Very long texts are permuted piece by piece.
    """
    if len(text) > PIECE:
        return "".join(same_format(text[i:i + PIECE], b"%s/%d/" % (key, i)) for i in range(0, len(text), PIECE))
    places = [PLACE.get(c.lower()) for c in text]
    size, value = 1, 0
    for place in filter(None, places):
        size, value = size * len(place[0]), value * len(place[0]) + place[1]
    # The format is part of the key, so that formats of equal size differ.
    form = "".join(p[0][0] if p else c for c, p in zip(text, places))
    key += form.encode()
    # One step on in permuted order: no text stays as it is, however short.
    value, out = permute((permute(value, size, key) + 1) % size, size, key, back=True), []
    for c, place in zip(reversed(text), reversed(places)):
        if place:
            value, digit = divmod(value, len(place[0]))
            c = place[0][digit].upper() if c.isupper() else place[0][digit]
        out.append(c)
    return "".join(reversed(out))


def luhn_valid(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(digits[0::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def plain_address(text: str) -> bool:
    """Whether an IPv4 address is written in ASCII digits without leading zeros."""
    return text.isascii() and all(str(int(part)) == part for part in text.split("."))


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity, unique to it within its kind."""
    key = key + kind.encode()
    if kind == "name":
        return regex.sub(r"\w+(?=\w)", lambda m: same_format(m[0], key), text)
    if kind == "email":
        local, _, domain = text.rpartition("@")
        host, _, suffix = domain.rpartition(".")
        kept, change, kept_end = "", f"{local}@{host}", f".{suffix}"
    elif kind == "phone" and text[0] == "+":
        cut = next(i for i, c in enumerate(text[1:], 1) if not c.isdigit() or i == 4)
        kept, change, kept_end = text[:cut], text[cut:], ""
    else:
        kept, change, kept_end = "", text, ""

    def fits(new: str) -> bool:
        if kind == "ip":
            return plain_address(new) == plain_address(text)
        return kind != "card" or luhn_valid(new) == luhn_valid(text)

    def step(old: str) -> str:
        if kind == "ip" and plain_address(text):
            number = int(ipaddress.IPv4Address(old))
            return str(ipaddress.IPv4Address(permute(number, 1 << 32, key)))
        return same_format(old, key)

    new = step(change)
    while not fits(new):
        new = step(new)
    return kept + new + kept_end


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each entity, in the order of the text."""
    found = [(*m.span(m.lastgroup), m.lastgroup) for m in ENTITY.finditer(text)]
    parts = {part for start, end, kind in found if kind == "name" for part in regex.split("[ -]", text[start:end])}
    if parts:
        found += [(*m.span(), "name") for m in MENTION.finditer(text) if m[0].capitalize() in parts]
    apart, last = [], 0
    for start, end, kind in sorted(found, key=lambda span: (span[0], -span[1])):
        if start >= last:
            apart.append((start, end, kind))
            last = end
    return apart


def _replace(key: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=100_000)(lambda kind, text: surrogate(kind, text, key))
        for batch in batches:
            texts, entities = [], []
            for text in batch.column(1).to_pylist():
                found, out, last = [], [], 0
                for start, end, kind in find_entities(text) if text and HINT.search(text) else ():
                    new = known(kind, text[start:end])
                    found.append({"kind": kind, "original": text[start:end], "surrogate": new})
                    out += [text[last:start], new]
                    last = end
                texts.append("".join([*out, text[last:]]) if found else text)
                entities.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(entities, ENTITIES)],
                names=["id", "text", "entities"])
    return run


ENTITIES = pa.list_(pa.struct([("kind", pa.string()), ("original", pa.string()), ("surrogate", pa.string())]))


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: its id, the text with surrogates, and ``entities``.

    ``entities`` lists kind, original and surrogate in the order of the text;
    keep it apart from the released texts.  ``key`` is secret: with it the
    surrogates can be computed again.  A NULL text stays NULL and an empty one
    empty; repeated rows are treated alike.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_replace(key.encode()), f"id {kind}, text STRING, entities ARRAY<STRUCT<"
                                                    "kind: STRING, original: STRING, surrogate: STRING>>")
            .withColumnRenamed("id", id_col))


def surrogate_collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals, or originals with several surrogates; none are expected."""
    pairs = replaced.select(F.explode("entities").alias("e")).select("e.*").distinct()
    return (pairs.groupBy("kind", F.col("surrogate").alias("text")).count().where("count > 1")
            .unionByName(pairs.groupBy("kind", F.col("original").alias("text")).count()
                         .where("count > 1")))
