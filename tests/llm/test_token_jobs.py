"""Packing and token counts against the tokenizer run on whole texts."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sales_signals.llm import packing, token_counts

TEXTS = [None, "", " ", "Hello, world!  It's 42°C…", "İstanbul ΣΑΣ\x1c!\x85ok é", "<|endoftext|> <|startoftext|>x end.<|EndOfText|>Start<|endoftext|>", "a" * 5000, "never-ending " * 9000, "H\u0331i E\u0301 A,B's isn't (x)[y]{z} \\q^_`'tis ROCK'N'ROLL 3.14", "日本語 テキスト\t\n\r\x0b\x0c x"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def whole(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def documents(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], ["web", "web", "web", "books", None][i // 2 % 5]) for i in range(90)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def test_every_token_is_packed_once(spark, path, whole):
    rows, frame = documents(spark)
    pieces, filled = defaultdict(list), defaultdict(list)
    for p in packing.pack(frame, path).collect():
        pieces[p.doc_id].append(p)
        filled[p.sequence_id].append((p.offset, p.length, p.doc_id))
    for i, text, _ in rows:
        ids, at = np.array([*whole(text), 2], "<u4"), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    last = max(filled)
    for sequence in range(last + 1):
        at = 0
        for offset, length, _ in sorted(filled[sequence]):
            assert offset == at and length > 0
            at += length
        assert at == 4096 or sequence == last


def test_sequences_hold_sources_in_their_shares(spark, path):
    rows, frame = documents(spark)
    source = {i: s for i, _, s in rows}
    found = packing.pack(frame, path).collect()
    total, so_far = Counter(), Counter()
    for p in found:
        total[source[p.doc_id]] += p.length
    everything = sum(total.values())
    for p in sorted(found, key=lambda p: (p.sequence_id, p.offset)):
        so_far[source[p.doc_id]] += p.length
        done = sum(so_far.values()) / everything
        assert all(abs(so_far[s] - done * total[s]) < 2.5 * packing.TURN for s in total)
    uneven = packing.pack(frame, path, shares={"books": 3.0, "web": 1.0}).collect()
    first = Counter()
    for p in uneven:
        if p.sequence_id < 3:
            first[source[p.doc_id]] += p.length
    assert first["books"] > 2 * first["web"]


def test_every_sequence_holds_many_sources(spark, path):
    rows = [(i, "some words to pack " * 50, f"source {i % 20}") for i in range(2000)]
    source = {i: s for i, _, s in rows}
    held = defaultdict(Counter)
    for p in packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), path).collect():
        held[p.sequence_id][source[p.doc_id]] += p.length
    turn = packing.turn_tokens(20)
    whole = [c for sequence, c in held.items() if sequence < max(held) - 1]
    assert all(len(c) == 20 and max(c.values()) - min(c.values()) <= turn for c in whole) and len(whole) > 80


def test_turns_before_a_place_are_counted():
    for shares, full in (([3, 1, 7], [30, 4, 9]), ([1, 1], [5, 0]), ([5], [12])):
        shares, full = np.array(shares), np.array(full)
        source = np.repeat(np.arange(len(full)), full)
        turn = np.concatenate([np.arange(n) for n in full])
        order = source[np.argsort(packing.turn_places(source, turn, shares, full))]
        got = packing.turns_before(np.arange(full.sum() + 1), shares, full)
        assert got.tolist() == [[int((order[:n] == s).sum()) for s in range(len(full))] for n in range(full.sum() + 1)]


def test_documents_are_cut_only_where_their_part_of_a_sequence_ends(spark, path):
    rows = [(i, "some words to pack " * 50, f"source {i % 5}") for i in range(1000)]
    source = {i: s for i, _, s in rows}
    found = sorted(packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), path).collect(), key=lambda p: (p.sequence_id, p.offset))
    whole = [p for p in found if p.sequence_id < found[-1].sequence_id - 1]
    parts = sum((a.sequence_id, source[a.doc_id]) != (b.sequence_id, source[b.doc_id]) for a, b in zip(whole, whole[1:]))
    assert parts == 5 * (whole[-1].sequence_id + 1) - 1
    assert len(found) <= len(rows) + parts + 20


def test_histogram_of_lengths(spark, path, whole):
    rows, frame = documents(spark)
    lengths = [len(whole(text)) for _, text, _ in rows]
    got = token_counts.length_histogram(frame, path).collect()
    assert [(r.length, r.n_docs) for r in got] == sorted(Counter(lengths).items())
    for r in got:
        assert r.docs_longer == sum(n > r.length for n in lengths)
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths)
        assert r.tokens_lost == sum(max(n - r.length, 0) for n in lengths)
        assert abs(r.share_within - sum(n <= r.length for n in lengths) / len(lengths)) < 1e-12


def test_empty_table(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(none, path).count() == token_counts.length_histogram(none, path).count() == 0
