"""Aligned tokens against a direct comparison of the two libraries' tokens, and long texts in parts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sales_signals.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def groups_directly(texts):
    byte_level = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
    letters = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters)}
    assert set(letters) == set(ByteLevel.alphabet())
    for text in texts:
        if not text:
            yield []
            continue
        a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        spelled = [
            [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a],
            [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b],
        ]
        if any(b"".join(s) != (" " + text).encode() for s in spelled):
            yield []
            continue
        groups, group, at, ends = [], ([], []), [0, 0], [0, 0]
        while at[0] < len(a) or at[1] < len(b):
            side = 0 if ends[0] <= ends[1] else 1
            group[side].append((a, b)[side][at[side]])
            ends[side] += len(spelled[side][at[side]])
            at[side] += 1
            if ends[0] == ends[1]:
                groups.append(group)
                group = ([], [])
        yield groups


def made_up_texts():
    rng = random.Random(2)
    parts = ["the", "Überraschung", "données", "<|endoftext|>", "<s>", "12345", "don't", "  ", "\n\n", "\t", "日本語", "🙂", "é", "unbelievably", "x" * 30, " ", "."]
    texts = [None, "", " ", "a", " lead", "trail ", "▁ sign", "a sign " * 30 + "within ▁ a text"]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 80))) for _ in range(200)]
    texts += [" ".join(rng.choice(["word", "longer", "tokenizer", "日本"]) for _ in range(600)), "abc" * 700, "end of it " * 90 + "日本語" * 100 + " and on " * 50]
    return texts


@pytest.mark.parametrize("range_bytes", [1 << 16, 50])
def test_equals_direct_alignment(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", range_bytes)
    texts = made_up_texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(9, texts[9], 1), (None, texts[10], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_A int")
    vocabularies = token_alignment.Vocabularies.read(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    got = Counter(map(tuple, token_alignment.link_report(docs, vocabularies).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()))
    groups = list(groups_directly([t for _, t, _ in rows]))
    counts = Counter((b[-1], a[-1]) for g in groups for a, b in g)
    highest = Counter()
    for (b, _), count in counts.items():
        highest[b] = max(highest[b], count)
    expected = Counter()
    for (doc_id, _, _), found in zip(rows, groups):
        links = [(b[-1], a[-1]) for a, b in found]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        expected[
            doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            sum(counts[k] == highest[k[0]] for k in links), sum(counts[k] for k in links), written and hashlib.sha256(written.encode()).hexdigest(),
        ] += 1
    assert got == expected
    assert sum(1 for g in groups if g) > 100


def test_empty_table(spark):
    vocabularies = token_alignment.Vocabularies.read(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    assert token_alignment.link_report(spark.createDataFrame([], "doc_id long, text string"), vocabularies).collect() == []
