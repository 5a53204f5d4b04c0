"""Quality scores on documents whose labels were held out."""

import os

import numpy as np

from sales_signals.llm import jobs, quality_classifier


def test_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = jobs.score_quality(spark, folder).collect()
    assert len(got) == 10_000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    held = [(r.score, labels[r.doc_id]) for r in got if r.held_out and r.doc_id in labels]
    assert sum((s >= 0.7) == q for s, q in held) >= 0.96 * len(held)
    assert abs(sum(s for s, _ in held) - sum(q for _, q in held)) < 0.04 * len(held)


def test_words_of_unlabelled_documents_have_vectors(spark):
    # Made-up texts; "decent" stands only in unlabelled ones, between the same words as "good".
    rows = [(i, "some good plain words here" if i % 2 else "bad ### ***") for i in range(40)] + [(i, "some decent plain words here") for i in range(40, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    model = quality_classifier.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int"))
    hashes = spark.sql("select xxhash64('good') good, xxhash64('decent') decent").first()
    good, decent = quality_classifier.look_up(model.vectors, np.array(list(hashes), np.int64).view(np.uint64))
    assert good @ decent > 0.99


def test_odd_rows(spark):
    rows = [(i, "good plain words here " * (i % 5 + 1) if i % 2 else "bad ### *** " * (i % 5 + 1)) for i in range(60)] + [(60, None), (61, ""), (None, "good plain"), (1, "good plain words here ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as words")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(60, None), (None, 1), (61, 7), (99, 1)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    got = quality_classifier.score(docs, model).collect()
    assert len(got) == len(rows)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in got if r.doc_id is not None and r.doc_id < 60)
    assert quality_classifier.score(docs.limit(0), model).count() == 0
    # Without labels nothing is known of any document.
    assert {r.score for r in quality_classifier.score(docs, quality_classifier.fit(docs, labels.limit(0))).collect()} == {0.5}
    assert quality_classifier.score(docs.limit(0), quality_classifier.fit(docs.limit(0), labels)).count() == 0


def test_very_long_text(spark):
    rows = [(i, "good plain words here" if i % 2 else "bad ### ***") for i in range(40)] + [(40, "good plain words here " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality_classifier.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int"))
    assert {r.doc_id: r.score for r in quality_classifier.score(docs, model).collect()}[40] >= 0
