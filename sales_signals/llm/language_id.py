"""Tell the language of a document by how well it compresses.

For each language, whole texts of a sample of labelled documents are joined
into a raw-content dictionary for zstandard.  A text is compressed with each
dictionary in turn: the fewest bytes name its language, since its words and
endings are found in that dictionary.  Long texts are compressed in blocks, so
that the dictionary counts throughout the text and not only at its start.

Only letters count, and their case is ignored.  A text that is null or has no
letter is ``und``.  Ties go to the language whose name sorts first.  A text of
a few words may take the same bytes with every dictionary; it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sales_signals.llm.frames import unused_name

#: The most labelled documents taken for each language, and the most bytes of them that a dictionary holds.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 100, 1 << 17
#: Bytes compressed at once.
BLOCK_BYTES = 1 << 13
#: A language is rejected if the next best needs less than this part more bytes.
#: Of 3,358 documents the dictionaries had not seen, 99% had a margin above 0.08;
#: 97% of those whose language had no dictionary stayed below 0.05.
LEAST_MARGIN = 0.05
LEVEL = 6
UNKNOWN = "und"

_LETTERS = regex.compile(r"\p{L}+")


def _letters(text: str | None) -> bytes:
    return " ".join(_LETTERS.findall((text or "").lower())).encode()


def _coders(dictionaries: list[bytes]) -> list[zstandard.ZstdCompressor]:
    coders = []
    for text in dictionaries:
        content = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
    return coders


def _sizes(letters: bytes, coders: list[zstandard.ZstdCompressor]) -> list[int]:
    """Compressed size of a text with each dictionary."""
    parts = [letters[i : i + BLOCK_BYTES] for i in range(0, len(letters), BLOCK_BYTES)]
    return [sum(len(coder.compress(part)) for part in parts) for coder in coders]


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from whole texts picked by a hash of ``doc_id``.

    What comes to the driver is bounded by ``SAMPLE_DOCUMENTS`` for each
    language, each no longer than a dictionary.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null").where(F.octet_length("text") <= DICTIONARY_BYTES)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Only ids are ranked; texts are then read for the few that were picked.
    picked = known.select("lang", "doc_id").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE_DOCUMENTS)
    ids = [r.doc_id for r in picked.select("doc_id").distinct().collect()]
    found: dict[str, bytes] = {}
    for row in sorted(known.where(F.col("doc_id").isin(ids)).select("lang", "doc_id", "text").collect()):
        text = _letters(row.text)
        if len(found.setdefault(row.lang, b"")) + len(text) < DICTIONARY_BYTES:
            found[row.lang] += text + b" "
    return {lang: text for lang, text in found.items() if text.strip()}


def with_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """All documents with one more column, their last: a struct of ``lang``, ``score`` and ``rejected``.

    ``score`` rises from 0 towards 1 with the bytes that the best language
    saves against the next best; an eighth of the text's size gives a half.
    ``rejected`` holds for texts without letters and where the margin is
    narrow.  The column is named ``language``, lengthened if ``docs`` has that
    name.
    """
    names = sorted(dictionaries)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = _coders([dictionaries[name] for name in names])

        def judge(text):
            letters = _letters(text)
            if not letters or not coders:
                return UNKNOWN, 0.0, True
            sizes = _sizes(letters, coders)
            best = min(range(len(names)), key=sizes.__getitem__)
            margin = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best]) - sizes[best]
            return names[best], margin / (margin + sizes[best] / 8), margin < LEAST_MARGIN * sizes[best]

        for batch in texts:
            yield pd.DataFrame([judge(text) for text in batch], columns=["lang", "score", "rejected"])

    # A filter on the result must not be moved below the function, which would then run twice.
    return docs.withColumn(unused_name(docs, "language"), classify.asNondeterministic()("text"))
