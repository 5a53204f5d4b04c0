"""Guess the product line of company posts that name no line.

Three steps, most certain first:

1. ``joined_name``: a word equal to the line's words run together, as in a
   hashtag (``#corpoebanho``);
2. ``partial_name``: the line whose name words (three letters or more,
   compared without a final "s") the post holds most of;
3. ``word_model``: a multinomial naive Bayes model trained on the posts
   that do name a line (their words, the keyword removed).

All three are equi-joins on a word against small per-line tables followed
by per-post aggregations.
Training is two partial aggregations (word counts per line, posts per
line).  Scoring joins each post's words to the word counts on the word, so
a post is only scored against lines for which at least one of its words
was seen in training; a post with no such word gets no tag.  No post is
paired with every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.functions.text import fold_text, folded_words
from sales_signals.operators.mentions import COMPANY_KEYWORD, company_feed, match_lines, post_words, search_terms


def train(labelled: DataFrame, keyword: str = COMPANY_KEYWORD) -> tuple[DataFrame, DataFrame]:
    """Word counts per line and per-line constants from (LINHA, words) rows.

    Returns ``word_counts`` (LINHA, word, n) and ``lines`` (LINHA, prior,
    denom) where prior = log P(line) and denom = log(words in line + V).
    """
    kw = fold_text(keyword)
    words = labelled.select("LINHA", F.explode(F.array_remove("words", kw)).alias("word"))
    word_counts = words.groupBy("LINHA", "word").agg(F.count(F.lit(1)).alias("n"))
    vocab = words.agg(F.count_distinct("word").alias("v"), F.lit(1).alias("one"))
    posts = labelled.groupBy("LINHA").agg(F.count(F.lit(1)).alias("docs"))
    totals = word_counts.groupBy("LINHA").agg(F.sum("n").alias("tokens"))
    all_docs = F.sum("docs").over(Window.partitionBy("one"))
    lines = (
        posts.join(totals, "LINHA", "left")
        .withColumn("one", F.lit(1))
        .join(F.broadcast(vocab), "one")
        .select(
            "LINHA",
            (F.log(F.col("docs")) - F.log(all_docs)).alias("prior"),
            F.log(F.coalesce("tokens", F.lit(0)) + F.col("v")).alias("denom"),
        )
    )
    return word_counts, lines


def tag_posts(unlabelled: DataFrame, word_counts: DataFrame, lines: DataFrame,
              keyword: str = COMPANY_KEYWORD) -> DataFrame:
    """Most likely line per post (post_id, words) with its log score and
    the number of the post's words that carried evidence."""
    kw = fold_text(keyword)
    posts = unlabelled.select("post_id", F.array_remove("words", kw).alias("words")).withColumn(
        "n_words", F.size("words")
    )
    evidence = (
        posts.select("post_id", "n_words", F.explode("words").alias("word"))
        .join(word_counts, "word")
        .groupBy("post_id", "n_words", "LINHA")
        .agg(F.sum(F.log1p(F.col("n").cast("double"))).alias("gain"), F.count(F.lit(1)).alias("evidence_words"))
        .join(F.broadcast(lines), "LINHA")
        .select("post_id", "LINHA", (F.col("prior") - F.col("n_words") * F.col("denom") + F.col("gain")).alias("score"),
                "evidence_words")
    )
    candidates = evidence
    best = candidates.groupBy("post_id").agg(
        F.max_by(F.struct("LINHA", "score", "evidence_words"), F.struct("score", "LINHA")).alias("t")
    )
    return best.select("post_id", "t.LINHA", F.col("t.score").alias("log_score"), "t.evidence_words")


def _stem(word: F.Column) -> F.Column:
    return F.regexp_replace(word, "s$", "")


def name_forms(terms: DataFrame, keyword: str = COMPANY_KEYWORD) -> tuple[DataFrame, DataFrame]:
    """Per line: its words run together (``joined``), and its name stems of
    three letters or more (``stem``) with how many it has (``n_stems``)."""
    kw = fold_text(keyword)
    words = F.array_remove("terms", kw)
    joined = terms.select("LINHA", F.array_join(words, "").alias("word"))
    stems = terms.select("LINHA", F.explode(F.filter(words, lambda w: F.length(w) >= 3)).alias("w")).select(
        "LINHA", _stem(F.col("w")).alias("stem")
    ).distinct()
    return joined, stems


def tag_by_name(unlabelled: DataFrame, terms: DataFrame) -> DataFrame:
    """Tags from the line name's forms: (post_id, LINHA, method, strength)."""
    joined, stems = name_forms(terms)
    words = unlabelled.select("post_id", F.explode("words").alias("word"))
    by_joined = words.join(joined, "word").select(
        "post_id", "LINHA", F.lit("joined_name").alias("method"), F.lit(1000.0).alias("strength")
    )
    by_stem = (
        words.select("post_id", _stem(F.col("word")).alias("stem")).distinct()
        .join(stems, "stem")
        .groupBy("post_id", "LINHA")
        .agg(F.count(F.lit(1)).cast("double").alias("strength"))
        .select("post_id", "LINHA", F.lit("partial_name").alias("method"), "strength")
    )
    both = by_joined.unionByName(by_stem)
    best = both.groupBy("post_id").agg(
        F.max_by(F.struct("LINHA", "method", "strength"), F.struct("strength", F.col("LINHA"))).alias("t")
    )
    return best.select("post_id", "t.LINHA", "t.method", "t.strength")


def post_line_tagger(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Company posts naming no line, each with its most likely line and how
    it was found; posts without any evidence are left out."""
    deduped = company_feed(posts)
    candidates = post_words(deduped)
    terms = search_terms(lines)
    matched = match_lines(deduped, terms)
    labelled = matched.select("LINHA", "post_id").join(candidates.select("post_id", "words"), "post_id")
    unlabelled = candidates.join(matched.select("post_id"), "post_id", "left_anti").select("post_id", "words")
    named = tag_by_name(unlabelled, terms)
    rest = unlabelled.join(named.select("post_id"), "post_id", "left_anti")
    word_counts, line_stats = train(labelled)
    modelled = tag_posts(rest, word_counts, line_stats).select(
        "post_id", "LINHA", F.lit("word_model").alias("method"), F.col("log_score").alias("strength")
    )
    return named.unionByName(modelled)


def naming_posts(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """(post_id, LINHA) for each line of which a post holds every word; ``posts`` has ``post_id`` and ``words``."""
    names = lines.select("LINHA", folded_words(F.col("LINHA")).alias("name")).where(F.size("name") > 0).withColumn("word", F.get("name", F.lit(0)))
    held = posts.select("*", F.explode("words").alias("word")).join(names, "word")
    return held.where(F.forall("name", lambda word: F.array_contains("words", word))).select("post_id", "LINHA")


def majority(labels: F.Column) -> F.Column:
    """The value that more than half of the non-null entries have, else null."""
    given = F.filter(labels, lambda label: label.isNotNull())
    votes = lambda label: F.size(F.filter(given, lambda other: other == label))
    return F.get(F.filter(F.array_distinct(given), lambda label: votes(label) * 2 > F.size(given)), F.lit(0))


def tags_against_labels(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Tags of posts that name no line, beside the line most of their human readers chose.

    ``posts`` holds ``post_id``, ``text`` and ``labels``, a list of what each
    reader chose.  The word model learns from the posts that name a line and
    never sees the labels.  A post without a known word gets the line named
    most often.
    """
    worded = posts.where("text is not null").select("post_id", "labels", folded_words(F.col("text")).alias("words"))
    named = naming_posts(worded, lines)
    word_counts, line_stats = train(named.join(worded, "post_id"))
    judged = worded.withColumn("label", majority(F.col("labels"))).where("label is not null").join(named, "post_id", "left_anti")
    tags = tag_posts(judged, word_counts, line_stats).select("post_id", F.col("LINHA").alias("tag"))
    # One row each: the usual line, and the first by name if no post names one.
    usual = line_stats.agg(F.max_by("LINHA", F.struct("prior", "LINHA")).alias("usual"))
    first = lines.agg(F.min("LINHA").alias("first"))
    told = judged.join(tags, "post_id", "left").join(F.broadcast(usual.join(first)))
    readers = F.size(F.filter("labels", lambda label: label.isNotNull())).cast("long")
    tag = F.coalesce("tag", "usual", "first")
    return told.select("post_id", "label", readers.alias("readers"), tag.alias("tag"), (tag == F.col("label")).alias("correct"))


def correct_shares(tagged: DataFrame) -> DataFrame:
    """Posts and the share of correct tags for each label, and overall where ``label`` is null."""
    return tagged.rollup("label").agg(F.count("*").alias("posts"), F.avg(F.col("correct").cast("int")).alias("share"))
