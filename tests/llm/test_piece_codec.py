"""Encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from sales_signals.llm import piece_codec


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    letters = ["a", "b", "e", "t", "h", "the", "ing", " ", "  ", "\n", "\t", "é", "é", "日", "本", "😀", "▁", "\x00", "<0x41>", "</s>", "=", "==", "1", "$$"]
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(1500)]
    long = ["a" * 3000, " " * 999, " " * 500 + "x", "ab" * 2000, "".join(rng.choice("abcdefgh=") for _ in range(20_000)), "==" * 3001, "word " * 5000]
    return ["", " ", "  a", "a ", *made, *long, *(" " * k + "end" for k in range(12, 40))]


def test_equals_the_library(path, texts):
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text) == ids, text[:80]
        assert codec.decode(ids) == library.decode(ids) == text.replace("▁", " ")


def test_documents(spark, path, texts):
    library = SentencePieceProcessor(model_file=path)
    rows = [(i, text) for i, text in enumerate([None, *texts])] + [(None, "x"), (0, None)]
    got = piece_codec.round_trips(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids_sha256"), path).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(i, len(ids := library.encode(t or "")), digest(",".join(map(str, ids))), digest(library.decode(ids))) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert piece_codec.round_trips(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
