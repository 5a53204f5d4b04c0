"""Language identification on documents it has not learned from."""

import os
import random

from sales_signals.llm import jobs, language_id


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    got = jobs.identify_languages(spark, folder).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == len(truth) and 0.25 < len(held) / len(got) < 0.42
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


def test_unlearned_languages_and_junk_go(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).select("doc_id", "text", "lang")
    held_out = docs.where("crc32(cast(doc_id as string)) % 3 = 1")
    dictionaries = language_id.language_dictionaries(docs.where("crc32(cast(doc_id as string)) % 3 <> 1"))
    share = lambda told: told.selectExpr("avg(int(language.rejected))").first()[0]
    assert share(language_id.with_language(held_out, dictionaries)) < 0.02
    for lang in dictionaries:
        others = {k: v for k, v in dictionaries.items() if k != lang}
        assert share(language_id.with_language(held_out.where(held_out.lang == lang), others)) > 0.9
    # Made-up words of random letters.
    rng = random.Random(6)
    junk = [(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 10))) for _ in range(n)),) for n in (100, 1000) for _ in range(100)]
    assert share(language_id.with_language(spark.createDataFrame(junk, "text string"), dictionaries)) > 0.99


def test_odd_texts_and_clashing_columns(spark):
    english, french = "the cat and the dog were with them " * 9, "le chat et les chiens sont dans une maison " * 9
    learned = spark.createDataFrame([(1, english, "en"), (2, french, "fr"), (3, None, "de"), (4, "!!", "xx"), (None, "y", "en"), (5, "z", None)], "doc_id long, text string, lang string")
    dictionaries = language_id.language_dictionaries(learned)
    assert set(dictionaries) == {"en", "fr"}
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "THE DOG and the cat were with them"), (6, "of it"), (7, "½ ² Ⅷ"), (5, "les chiens et le chat " * 30_000), (None, "les chiens sont dans une maison")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as Language")
    told = language_id.with_language(frame, dictionaries)
    assert told.columns == ["doc_id", "text", "Language", "language_"]
    got = {r.doc_id: r.language_ for r in told.collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, 5, 7, None)] == ["und", "und", "und", "en", "fr", "und", "fr"]
    # Two short words take the same bytes with both dictionaries.
    assert [got[i].rejected for i in (1, 2, 3, 4, 5, 6, 7)] == [True, True, True, False, False, True, True]
    assert {r.language_.lang for r in language_id.with_language(frame, {}).collect()} == {"und"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.language_dictionaries(docs) == {}
    assert language_id.with_language(docs, {"en": b"the "}).collect() == []
