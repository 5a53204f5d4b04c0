"""Named corpus jobs over a folder of input tables.

Each takes a ``SparkSession`` and the folder holding ``<table>.parquet`` and
returns one row per document, piece, length or match, computed over the whole
table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_signals.llm import (
    language_id,
    line_dedup,
    near_dedup,
    nearest_neighbours,
    packing,
    piece_codec,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    token_alignment,
    token_counts,
)
from sales_signals.sources.tables import read_table


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; ``held_out`` marks the other third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    dictionaries = language_id.language_dictionaries(docs.where(~held_out))
    told = language_id.with_language(docs.select("doc_id", "text"), dictionaries)
    return told.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because a 20-word window covering them starts earlier."""
    found = substring_dedup.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "cut.n_words", "cut.n_removed", "cut.kept_sha256")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of lines that stand earlier in the corpus, and how many lines went."""
    return line_dedup.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its smallest id."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4,096 tokens, each source in its share."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path())


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have each encoded length, and what every context limit would cut."""
    return token_counts.length_histogram(read_table(spark, folder, "documents"), tokenizer_path())


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's words, symbols and repeats, and whether the rules together keep it."""
    return quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text")).drop("votes")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, learned from three quarters of the labels; ``held_out`` marks the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality_classifier.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = quality_classifier.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def check_piece_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece ids of each document, with digests of the ids and of the text decoded from them."""
    return piece_codec.round_trips(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def deal_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the slot of each document, with shards of nearly equal bytes and equal texts in one shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    dealt = sharding.with_shards(docs, F.col("size"), F.col("same_text"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "place.shard", "place.slot", F.lit(None).cast("int").alias("grown_shard"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are in the corpus."""
    vocabularies = token_alignment.Vocabularies.read(tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model"))
    return token_alignment.link_report(read_table(spark, folder, "documents"), vocabularies)
