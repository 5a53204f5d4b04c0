"""Token ids of whole texts, each distinct word of a batch encoded once.

For tokenizers that ignore case and white space, and whose tokens hold either
letters or punctuation, a text's ids are those of its words end to end, with
letters and the punctuation after them taken as separate words.  An apostrophe
stays with its letters, since endings such as "'s" are one token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words encoded as one line, lines encoded in one go, and words whose ids are put in place at a time.
LINE_WORDS, LINES, PLACED_WORDS = 1000, 20, 1 << 19


class WordEncoder:
    """Encodes texts as the tokenizer does by default, so a special token's name in a text is that token; a null text has none."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()) or "$^"
        self.dtype = id_type(self.tokenizer.get_vocab_size())

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each word has."""
        lengths, ids, sizes = pc.utf8_length(words).to_numpy(), [np.zeros(0, self.dtype)], np.zeros(len(words), np.int64)
        for at in range(0, len(words), LINES * LINE_WORDS):
            lines = range(at, min(at + LINES * LINE_WORDS, len(words)), LINE_WORDS)
            texts = [" ".join(words[i : i + LINE_WORDS].to_pylist()) for i in lines]
            for i, found in zip(lines, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
                ends = np.cumsum(lengths[i : i + LINE_WORDS] + 1)
                word = np.searchsorted(ends, np.fromiter((o[0] for o in found.offsets), np.int64, len(found)), "right")
                sizes[i : i + LINE_WORDS] = np.bincount(word, minlength=len(ends))
                ids.append(np.array(found.ids, self.dtype))
        return np.concatenate(ids), sizes

    def _words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct words end to end, the size of each, each word's number among them, and the texts' bounds."""
        texts = pc.replace_substring_regex(texts.fill_null(""), r"([A-Za-z])([!-&(-/:-@\[-`{-~])", r"\1 \2")
        if not pc.any(pc.match_substring_regex(texts, r"\p{M}")).as_py():  # a mark may join a capital otherwise than its small letter
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        bounds = words.offsets.to_numpy()
        return *self._encode_words(coded.dictionary), coded.indices.to_numpy(), bounds - bounds[0]

    def _whole(self, texts: pa.StringArray) -> tuple[pa.StringArray, dict[int, list[int]]]:
        """The texts without those that name a special token, and the ids of these."""
        named = pc.match_substring_regex(texts, self.special, ignore_case=True).fill_null(False)
        found = {i: self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(named.to_numpy(zero_copy_only=False)).tolist()}
        return (pc.if_else(named, "", texts) if found else texts), found

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text's."""
        texts, whole = self._whole(texts)
        ids, bounds = self._encode_plain(texts)
        if not whole:
            return ids, bounds
        parts = [np.array(whole[i], self.dtype) if i in whole else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(part) for part in parts])])

    def _encode_plain(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes, words, bounds = self._words(texts)
        starts, ends = np.cumsum(sizes) - sizes, np.concatenate([[0], np.cumsum(sizes[words])])
        placed = np.empty(ends[-1], self.dtype)
        for at in range(0, len(words), PLACED_WORDS):
            part = words[at : at + PLACED_WORDS]
            first, end = ends[at], ends[at + len(part)]
            placed[first:end] = ids[np.repeat(starts[part] - ends[at : at + len(part)], sizes[part]) + np.arange(first, end)]
        return placed, ends[bounds]

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """How many tokens each text has."""
        texts, whole = self._whole(texts)
        _, sizes, words, bounds = self._words(texts)
        counts = np.diff(np.concatenate([[0], np.cumsum(sizes[words])])[bounds])
        for i, ids in whole.items():
            counts[i] = len(ids)
        return counts


def text_blocks(batch: pa.RecordBatch, size: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``text`` takes about ``size`` bytes together."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def id_type(vocabulary: int) -> str:
    """Numpy type that packed ids of a vocabulary of this size have."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON: a fixed vocabulary, read once and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
