"""Exact histogram of encoded document lengths.

Documents are encoded whole and counted by their number of tokens.  Sums over
the lengths from each one upwards then answer, for every context limit, how
many documents exceed it and how many tokens are left when longer ones are
truncated.  The histogram has as many rows as there are different lengths,
however many documents there are.

Null and empty texts have length 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sales_signals.llm.token_ids import WordEncoder, read_tokenizer, text_blocks


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per encoded length, shortest first.

    ``n_docs`` have exactly ``length`` tokens and ``docs_longer`` have more;
    ``share_within`` of all documents have at most that many.
    ``tokens_truncated`` is the total when every document is cut to
    ``length``, and ``tokens_lost`` what the cut takes away.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for rows in text_blocks(batch):
                yield pa.RecordBatch.from_arrays([encoder.count(rows.column("text"))], names=["length"])

    counts = docs.select("text").mapInArrow(lengths, "length long").groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))
    # One row per distinct length reaches this window, not one per document.
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("n_docs")
    return counts.select(
        "length", "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("above"),
        F.sum("n_docs").over(everything).alias("docs"), F.sum(tokens).over(everything).alias("tokens"),
    ).select(
        "length", "n_docs", "docs_longer", (1 - F.col("docs_longer") / F.col("docs")).alias("share_within"),
        (F.col("tokens") - F.col("above") + F.col("docs_longer") * F.col("length")).alias("tokens_truncated"),
        (F.col("above") - F.col("docs_longer") * F.col("length")).alias("tokens_lost"),
    ).orderBy("length")
