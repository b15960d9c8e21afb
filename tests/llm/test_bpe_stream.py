"""Token ids and decoded texts against the tokenizers library, on made-up texts."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from veloflow.llm import bpe_stream
from veloflow.llm.tokens import byte_symbols

TEXTS = [
    None, "", " \n\t ", "Hello World, don't we'll 'S 'ss 12 3½²!?", "<|endoftext|>", "a<|endoftext|>b <|startoftext|><|end",
    "É È ẞß İI ΑΣ ﬁ é ́x", "日本語のテキスト 漢字", "\x00\x01! \x1c\x85y\xa0z", "x" * 9000, "ab" * 5000 + "!",
    "abcdefghijklmnopqrstuvwxyz" * 400, "!?" * 4000, "વ àªµ", "word " * 3000, "é" * 7000, "12 " * 10, "'" * 50,
]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_and_texts_equal_the_library(spark, definition):
    library = Tokenizer.from_str(definition)
    rng = random.Random(5)
    texts = TEXTS + ["".join(chr(rng.choice([rng.randint(0, 255), rng.randint(97, 122), 32])) for _ in range(300))
                     for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id LONG, text STRING, id STRING, n_tokens INT")
    encoded = bpe_stream.encode_texts(docs)
    plain = bpe_stream.decode_ids(encoded, readable=False)
    texts_of = {r["doc_id"]: r["text"] for r in plain.collect()}
    for row in encoded.collect():
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected, texts[row["doc_id"]]
        assert row["n_tokens"] == len(expected)
        assert texts_of[row["doc_id"]] == library.decode(expected, skip_special_tokens=False)
    assert bpe_stream.decode_ids(bpe_stream.encode_texts(docs.limit(0))).count() == 0


def test_readable_text_restores_words(definition):
    encoder, decoder = bpe_stream.Encoder(definition), bpe_stream.Decoder(definition, readable=True)
    assert decoder.decode(encoder.encode("Größe  DON'T 日本 x<|endoftext|>y")) == "größe don 't 日本 x <|endoftext|> y"
    half = encoder.encode("漢")[:4]
    assert decoder.decode(half).startswith("�") and decoder.decode(b"") == ""


def test_pieces_of_long_texts(definition, monkeypatch):
    encoder, text = bpe_stream.Encoder(definition), "Some words, and 漢字 more.\nNext " * 40
    whole = encoder.encode(text)
    monkeypatch.setattr(bpe_stream, "CHARACTERS_AT_ONCE", 7)
    assert encoder.encode(text) == whole


def test_window_with_random_merges():
    """Words far longer than the window, over few letters, where merges compete most."""
    rng = random.Random(6)
    for trial in range(150):
        symbols = byte_symbols()
        tokens, merges = ["a", "b", "c", "a</w>", "b</w>", "c</w>"], []
        while len(merges) < rng.randint(3, 40):
            a, b = rng.choice([t for t in tokens if not t.endswith("</w>")]), rng.choice(tokens)
            if a + b not in tokens and len(a + b) < 16:
                merges.append((a, b))
                tokens.append(a + b)
        names = symbols + [s + "</w>" for s in symbols] + [a + b for a, b in merges]
        vocabulary = {name: i for i, name in enumerate(names)}
        library = Tokenizer(models.BPE(vocabulary, merges, end_of_word_suffix="</w>"))
        transducer = bpe_stream.Transducer({"vocab": vocabulary, "merges": merges, "end_of_word_suffix": "</w>"})
        for letters in ("a", "ab", "abc"):
            word = "".join(rng.choice(letters) for _ in range(6 * transducer.lookahead + trial))
            assert list(transducer.encode(word)) == library.encode(word).ids, (merges, word)


def test_other_tokenizer_files_are_refused(definition):
    other = json.loads(definition)
    other["normalizer"] = None
    with pytest.raises(ValueError):
        bpe_stream.Encoder(json.dumps(other))
