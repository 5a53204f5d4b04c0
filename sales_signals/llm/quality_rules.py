"""Judge documents by rules that vote, weighted by how accurate they prove to be.

Each rule looks at one property of a text and votes for good or bad, or
abstains.  No document is labelled: expectation-maximisation finds the
accuracies of the rules and the share of good documents under which the votes
seen are most likely.  A document is then kept by its posterior probability of
being good, so that one failed rule does not decide alone.

Everything is built from DataFrame functions.  The counts of a document are
stored once, without its text; the iterations run over the table of vote
patterns, which has at most three rows for each rule, multiplied.

Null texts have no words.  Texts without words fail the base limits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.frames import WORD_GAP, bind, words
from sales_signals.plans.checkpoints import stored

#: Words in the windows whose repetition within a text is counted.
WINDOW = 8
#: Base limits: the fewest words, and the largest share of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 0.3
ITERATIONS = 15
#: Rates of votes stay within these bounds, so that no single vote is certain.
LEAST_RATE, MOST_RATE = 0.005, 0.995

#: A word of letters, with a hyphen, apostrophe or one punctuation mark at most.
_PLAIN_WORD = "(?:^|(?<=[\\x20\\x09-\\x0D]))\"?[\\p{L}\\p{M}'\u2019-]+[.,;:!?\"]?(?=[\\x20\\x09-\\x0D]|$)"


def repeated_words(parts: Column, window: int = WINDOW) -> Column:
    """Words lying in windows that occur twice or more in the same text, the first occurrence included.

    ``parts`` is the array of words.  Windows are compared by 64-bit hashes.
    """
    prints = bind(F.transform(parts, lambda w: F.xxhash64(w)), lambda w: F.when(F.size(w) < window, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
    ))

    def covered(found: Column) -> Column:
        # Equal windows come together when sorted; each repeated one covers the words up to the next, or a whole window.
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("print"), i.alias("at"))))

        def starts(sorted_windows: Column) -> Column:
            same = lambda x, i: (F.get(sorted_windows, i - 1)["print"] == x["print"]) | (F.get(sorted_windows, i + 1)["print"] == x["print"])
            return F.sort_array(F.transform(F.filter(sorted_windows, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
            return F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x)

        return bind(bind(ordered, starts), total)

    return bind(prints, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0).cast("long")).otherwise(covered(x)))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at, as counts over the whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit("[^\\x20\\x09-\\x0D]")))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        repeated_words(w).alias("n_repeat_words"),
    )
    counts = docs.select(
        "doc_id", bind(words(text), of_words).alias("of_words"),
        F.length(F.regexp_replace(text, WORD_GAP, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?]{2}")).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(_PLAIN_WORD)).cast("long").alias("n_plain_words"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
    )
    return counts.select("doc_id", "of_words.*", *counts.columns[2:])


def votes() -> dict[str, Column]:
    """The rules: 1 votes good, 0 bad, null abstains.  Each has a band in which it does not judge."""
    def rule(value: Column, good, bad) -> Column:
        return F.when(good(value), 1).when(bad(value), 0)

    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    length = per_word("word_chars")
    return {
        "plain_words": rule(per_word("n_plain_words"), lambda x: x > 0.85, lambda x: x < 0.7),
        "word_length": rule(length, lambda x: x.between(3, 9), lambda x: (x < 2) | (x > 12)),
        "symbols": rule(per_word("n_symbols"), lambda x: x < 0.02, lambda x: x > 0.1),
        "capitals": rule(F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), lambda x: x < 0.1, lambda x: x > 0.3),
        "shouts": rule(per_word("n_shouts"), lambda x: x < 0.01, lambda x: x > 0.05),
        "repeated_lines": rule(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), lambda x: x < 0.1, lambda x: x > 0.3),
        "repeated_words": rule(per_word("n_repeat_words"), lambda x: x < 0.1, lambda x: x > 0.3),
        "variety": rule(per_word("n_distinct_words") * F.log2(F.col("n_words") + 2), lambda x: x > 2.5, lambda x: x < 1.2),
    }


def _good(rates: list[tuple[float, float]], share: float) -> Column:
    """Posterior probability of a good document, given how often each rule votes good on good and on bad ones."""
    odds = F.lit(math.log(share / (1 - share)))
    for i, (on_good, on_bad) in enumerate(rates):
        vote = F.col("votes")[i]
        odds += F.when(vote == 1, math.log(on_good / on_bad)).when(vote == 0, math.log((1 - on_good) / (1 - on_bad))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def learn_rules(voted: DataFrame, rules: int) -> tuple[list[tuple[float, float]], float]:
    """Each rule's rate of good votes on good and on bad documents, and the share of good ones.

    ``voted`` has an array ``votes`` for each document.  Documents with a bad
    vote are taken as more likely bad to start with.
    """
    patterns = stored(voted.groupBy("votes").agg(F.count(F.lit(1)).alias("docs")))
    bound = lambda x: min(max(x, LEAST_RATE), MOST_RATE)
    rates, share = [(0.5, 0.5)] * rules, 0.5
    good = F.when(F.exists("votes", lambda v: v == 0), 0.2).otherwise(0.9)
    for _ in range(ITERATIONS):
        cast = patterns.select("docs", good.alias("good"), F.posexplode("votes").alias("rule", "vote"))
        sums = cast.groupBy("rule", "vote").agg(F.sum(F.col("docs") * F.col("good")).alias("good"), F.sum(F.col("docs") * (1 - F.col("good"))).alias("bad"))
        got = {(r.rule, r.vote): (r.good, r.bad) for r in sums.collect()}
        found = lambda rule, vote, side: got.get((rule, vote), (0.0, 0.0))[side]
        rates = [
            tuple(bound((found(i, 1, side) + 1) / (found(i, 1, side) + found(i, 0, side) + 2)) for side in (0, 1)) for i in range(rules)
        ]
        total = [sum(found(0, vote, side) for vote in (0, 1, None)) for side in (0, 1)]
        share = bound((total[0] + 1) / (sum(total) + 2))
        good = _good(rates, share)
    return rates, share


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``good`` (the posterior) and ``kept``."""
    rules = votes()
    voted = stored(text_counts(docs)).withColumn("votes", F.array(*rules.values()))
    rates, share = learn_rules(voted, len(rules))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words"))
    return voted.withColumn("base_failed", failed).withColumn("good", _good(rates, share)).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= threshold))
