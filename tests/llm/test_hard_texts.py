"""Made-up texts of a kind that once stopped or stalled a job."""

import hashlib
import os
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from veloflow.llm import secrets, surrogates, tokens, toxicity

KEY = b"key"


def replaced(text):
    out, last = [], 0
    for start, end, kind in surrogates.find_entities(text):
        out += [text[last:start], surrogates.surrogate(kind, text[start:end], KEY)]
        last = end
    return "".join(out) + text[last:]


@pytest.mark.parametrize("address", ["10.01.02.03", "١٠.١.٢.٣", "00.00.00.00", "8.8.8.8"])
def test_odd_addresses_are_replaced(address):
    new = replaced(f"build {address} ready")
    assert address not in new and new.startswith("build ") and new.endswith(" ready")
    assert [len(part) for part in new.split()[1].split(".")] == [len(p) for p in address.split(".")] or address == "8.8.8.8"


@pytest.mark.parametrize("length", [200, 4800, 1_000_000])
def test_no_letter_of_a_long_mail_address_stays_readable_for_long(length):
    local = "abcdefghij" * (length // 10)
    started = time.monotonic()
    new = replaced(f"write to {local}@example.org now").split()[2]
    assert len(new) == len(f"{local}@example.org") and time.monotonic() - started < 20
    assert sum(a == b for a, b in zip(new, local)) < length * 0.2
    assert new[:37] != local[:37]


def test_different_addresses_stay_different():
    texts = [f"{i}.{j:02}.7.1" for i in range(30) for j in range(30)] + [f"{i}.{j}.7.1" for i in range(30) for j in range(10, 30)]
    distinct = set(texts)
    assert len({surrogates.surrogate("ip", t, KEY) for t in distinct}) == len(distinct)


@pytest.mark.parametrize("text", ["a" * 1_000_000, "0123456789abcdef" * 60_000, " " * 1_000_000])
def test_megabytes_without_entities_take_seconds(text):
    started = time.monotonic()
    surrogates.find_entities(text)
    assert time.monotonic() - started < 15


def test_long_runs_of_spaces_are_encoded():
    definition = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library, ids = Tokenizer.from_str(definition), tokens.TokenIds(definition)
    for text in (" " * 1_000_000, "word" + " \n" * 300_000 + "word", " " * 4095 + "x"):
        assert ids.encode(text) == library.encode(text, add_special_tokens=False).ids


def timed(call, *args):
    started = time.monotonic()
    found = call(*args)
    assert time.monotonic() - started < 20
    return found


def test_random_strings_of_eighteen_characters_are_found():
    # A made-up key.
    for length in (18, 19, 24):
        key = b"Zk3vQ9xL2mT7bR5wY8cH4nJ6"[:length]
        assert secrets.find_secrets(b"blob " + key + b" here") == [(5, 3, 5 + length)]
    assert secrets.find_secrets(b"a photosynthetically internationalised the_quick-brown/fox") == []


def test_texts_full_of_hashes_are_scanned_in_order():
    hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000)]
    text = "é " + " ".join(hashes)
    batch = pa.RecordBatch.from_pydict({"id": [1], "text": [text]})
    spans = timed(next, secrets._scan(iter([batch])))["spans"][0].as_py()
    assert [text[s["start"]:s["end"]] for s in spans] == hashes


@pytest.fixture(scope="module")
def score():
    # A made-up insult that the lexicon knows, and a language model without preferences.
    bits = np.full((toxicity.CODES,) * 3, 5.0)
    run = toxicity._score(SimpleNamespace(value=(bits, {"blorgish$": 0.9})))
    return lambda text: next(run(iter([pa.RecordBatch.from_pydict({"id": [1], "text": [text]})])))["score"][0].as_py()


def test_insults_are_found_anywhere_in_a_chain_of_words(score):
    harmless = "garden-flower-table-window-kitchen-summer-picture"
    for text in (f"bl0rgish-{harmless}", f"{harmless}-bl0rgish", f"{harmless}/bl0rgi$h_{harmless}", "b-l-o-r-g-i-s-h"):
        assert score(text) > 0.7
    assert score(harmless) < 0.1


@pytest.mark.parametrize("text", ["a" * 1_000_000, "a1" * 500_000, " " * 1_000_000, "#" * 1_000_000, "0f-" * 300_000])
def test_megabytes_without_words_are_scored_and_scanned_in_seconds(score, text):
    assert timed(score, text) < 0.1
    assert all(kind == 2 for _, kind, _ in timed(secrets.find_secrets, text.encode()))
