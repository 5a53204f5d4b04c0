"""Word folding against unicodedata, and search-response parsing on made-up bodies."""

import json

from sales_signals.functions.text import fold, folded_words, folded_words_of
from tests import brute

# Made-up texts: precomposed and decomposed accents, case, digits, punctuation.
TEXTS = [
    "Arômata PERFUMARIA", "Arômata perfumaria!", "#Aromata #corpoebanho", "PROTEÇÃO SOLAR 50",
    "proteção̧ solar", "aromatas não", "", "  ", "İstanbul ŒUVRE ﬁne", "Ελληνικά ΆΈ",
]


def test_fold_and_words_match_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = df.select("t", fold(df.t).alias("f"), folded_words(df.t).alias("w")).collect()
    for r in got:
        assert r.f == brute.fold(r.t)
        assert set(r.w) == brute.words(r.t)
        assert r.w == folded_words_of(r.t)


def _body(posts, users=None, count=None):
    b = {"data": posts}
    if users is not None:
        b["includes"] = {"users": users}
    if count is not None:
        b["meta"] = {"result_count": count}
    return json.dumps(b, ensure_ascii=False)
