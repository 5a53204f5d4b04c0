"""Encode and decode texts with a SentencePiece BPE model, in numpy.

Pairs of neighbouring pieces are merged, the best-scored pair first and the
leftmost among equals, until no pair is a piece of the vocabulary.  All words
of a batch are merged together: their pieces lie end to end in one array, each
round finds every word's best pair, merges it, and closes the gaps.  Words in
which no pair remains leave the array.  Equal pairs of a word are merged in
the same round where no longer piece can come between them, so a very long
word takes few rounds.

The results are those of the sentencepiece library for models that keep text
as it is apart from marking spaces, add a space in front, and whose pieces
hold spaces only at their start.  Characters without a piece become bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sales_signals.llm.token_ids import text_blocks

SPACE = "▁"
_NONE = np.int64(2**62)


class PieceCodec:
    """The vocabulary of a model, and the pairs that make up its pieces."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i)}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.unknown = library.unk_id()
        self.bytes = {i: b for b, i in self.byte_ids.items()}
        plain = {self.pieces[i]: i for i in range(size) if i not in self.special and i not in self.bytes}
        # Characters that only occur within longer pieces get numbers beyond the vocabulary.
        self.symbols = dict(plain)
        for char in sorted({c for piece in plain for c in piece} - plain.keys()):
            self.symbols[char] = size + len(self.symbols)
        self.limit = size + 2 * len(self.symbols)
        # The number of each character; those that no piece holds are told apart by their own code, below zero.
        self.symbol_of = ~np.arange(0x110000, dtype=np.int64)
        for text, number in self.symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = number
        self.texts = ["" if i in self.special else piece.replace(SPACE, " ") for i, piece in enumerate(self.pieces)]
        order = {score: rank for rank, score in enumerate(sorted({-library.get_score(i) for i in plain.values()}))}
        pairs = sorted(
            (self.symbols[piece[:k]] * self.limit + self.symbols[piece[k:]], order[-library.get_score(i)], i)
            for piece, i in plain.items() for k in range(1, len(piece)) if piece[:k] in self.symbols and piece[k:] in self.symbols
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        # A piece may be merged throughout a word at once if all pieces made from it rank after it.
        self.alone = np.zeros(self.limit, bool)
        rank_of = np.full(self.limit, -1)
        rank_of[self.merged] = self.ranks
        for part in (self.pairs // self.limit, self.pairs % self.limit):
            self.alone[part[self.ranks <= rank_of[part]]] = True

    def _pair_at(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; the rank is ``_NONE`` where there is none."""
        key = left * self.limit + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NONE), self.merged[at]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, a word being text whose spaces, written as ``SPACE``, all come first."""
        symbol = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, piece = np.full(len(symbol), _NONE), np.zeros(len(symbol), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], piece[inner] = self._pair_at(symbol[inner], symbol[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == _NONE
            if over.any():
                done.append((word[over], symbol[over]))
                symbol, word, rank, piece, best = (x[~over] for x in (symbol, word, rank, piece, best))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == best)
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            # Of pairs that overlap, every second one is merged, counted from the left.
            run = np.append(True, at[1:] != at[:-1] + 1) | first
            place = np.arange(len(at))
            place -= np.maximum.accumulate(np.where(run, place, 0))
            at = at[first | (~self.alone[piece[at]] & (place % 2 == 0) & (piece[at] == np.repeat(piece[at[first]], np.diff(np.append(np.flatnonzero(first), len(at))))))]
            symbol[at] = piece[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            new = at - np.arange(len(at))
            symbol, word, rank, piece = (x[keep] for x in (symbol, word, rank, piece))
            # Only the pairs on either side of a merged piece have changed.
            near = np.concatenate([new, new[new > 0] - 1])
            rank[near] = _NONE
            near = near[near + 1 < len(symbol)]
            near = near[word[near] == word[near + 1]]
            rank[near], piece[near] = self._pair_at(symbol[near], symbol[near + 1])
        if not done:
            return [[] for _ in words]
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        bounds = np.searchsorted(word[order], np.arange(len(words) + 1)).tolist()
        ids = symbol[order]
        plain = (ids >= 0) & (ids < len(self.pieces))
        whole = np.bincount(word, ~plain[np.argsort(order, kind="stable")], len(words)) == 0
        listed = ids.tolist()
        return [
            listed[a:b] if whole[i] else [x for s in listed[a:b] for x in self._spelled(s)]
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
        ]

    def _spelled(self, symbol: int) -> list[int]:
        """A character without a piece, as the ids of its bytes."""
        if 0 <= symbol < len(self.pieces):
            return [symbol]
        char = chr(~symbol) if symbol < 0 else next(c for c, i in self.symbols.items() if i == symbol)
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown]

    def decode_pieces(self, ids: list[int]) -> str:
        """The text of some ids, with the space that may stand in front."""
        if self.bytes.keys().isdisjoint(ids):
            return "".join(map(self.texts.__getitem__, ids))
        return b"".join(bytes([self.bytes[i]]) if i in self.bytes else self.texts[i].encode() for i in ids).decode(errors="replace")

    def encode(self, text: str | None) -> list[int]:
        return [i for ids in self.encode_words(split_words(text)) for i in ids]

    def decode(self, ids: list[int]) -> str:
        return self.decode_pieces(ids).removeprefix(" ")


#: Distinct words merged together, few enough for a processor's cache.
MERGED_WORDS = 10_000
#: No piece reaches from a letter to a following space, nor over more than sixteen spaces.
_WORD = re.compile(f"{SPACE}{{16}}(?={SPACE})|{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def split_words(text: str | None) -> list[str]:
    """The parts of a text that are encoded by themselves; none for an empty one."""
    if not text:
        return []
    words = text.split(" ")
    if "" not in words and SPACE not in text:  # single spaces only, so each word has one
        return [SPACE + word for word in words]
    return _WORD.findall(SPACE + text.replace(" ", SPACE))


def round_trips(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, number of ids, and digests of the ids (decimal, with commas) and of the text decoded from them.

    Null texts are empty.  Each distinct word of a batch is encoded and
    decoded once.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        names = [str(i) for i in range(len(codec.pieces))]
        for batch in batches:
            for rows in text_blocks(batch, 1 << 24):
                split = [split_words(text) for text in rows.column("text").to_pylist()]
                distinct = list({word for words in split for word in words})
                known = {}
                for at in range(0, len(distinct), MERGED_WORDS):
                    part = distinct[at : at + MERGED_WORDS]
                    known |= {w: (len(ids), ",".join(map(names.__getitem__, ids)), codec.decode_pieces(ids)) for w, ids in zip(part, codec.encode_words(part))}
                found = []
                for words in split:
                    parts = [known[word] for word in words]
                    text = "".join([p[2] for p in parts]).removeprefix(" ")
                    found.append((sum(p[0] for p in parts), hashlib.sha256(",".join([p[1] for p in parts]).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
                counts, ids, texts = zip(*found)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(texts)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")
