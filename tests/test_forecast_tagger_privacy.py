"""Open-ended jobs: forecast against a pandas version, the tagger's held-out
accuracy, and masking round trips."""

import os

import pytest
from pyspark.sql import functions as F

from sales_signals import runs
from sales_signals.operators import conform, feed, forecast, marts, privacy, tagger
from sales_signals.operators.mentions import match_lines, post_words, search_terms
from sales_signals.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_forecast_matches_pandas(spark, folder):
    sales = conform.conform_sales(tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder))
    lm = marts.sales_by_line_month(sales)
    pdf = lm.toPandas()
    pdf["m"] = pdf.ANO.astype(int) * 12 + pdf.MES.astype(int) - 1
    t = pdf.m.max() + 1
    expected = {}
    for line, g in pdf.groupby("LINHA"):
        q = dict(zip(g.m, g.QTD_VENDA))
        recent = [q[m] for m in range(t - 3, t) if m in q]
        prior = [q[m] for m in range(t - 15, t - 12) if m in q]
        if (t - 12) in q and sum(prior) > 0 and recent:
            expected[line] = round(q[t - 12] * sum(recent) / sum(prior))
        elif recent:
            expected[line] = round(sum(recent) / len(recent))
    got = {r.LINHA: r.forecast_qty for r in forecast.line_sales_forecast(lm).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert abs(got[k] - expected[k]) <= 1


def test_forecast_ignores_stray_late_dates(spark):
    # Made-up mart: three lines sell every month of 2019, one sale is dated 2099.
    rows = [(line, "2019", f"{m:02d}", 10 * m) for line in ("A", "B", "C") for m in range(1, 13)]
    mart = spark.createDataFrame([*rows, ("A", "2099", "01", 1)], "LINHA string, ANO string, MES string, QTD_VENDA long")
    got = {tuple(r) for r in forecast.line_sales_forecast(mart).collect()}
    assert got == {(line, "2020", "01", 110, "recent_mean") for line in ("A", "B", "C")}


def test_tagger_on_partly_named_held_out_posts(spark, folder):
    posts = feed.dedupe_posts(tables.social_posts(spark, folder))
    lines = tables.line_names(spark, folder)
    terms = search_terms(lines)
    matched = match_lines(posts, terms)
    words = post_words(posts).select("post_id", "words")
    labelled = matched.select("LINHA", "post_id").join(words, "post_id")
    # Hold out a fifth of the posts naming a line; drop the first word of
    # the line's name from them, so they name it only in part.
    held = labelled.where(F.abs(F.hash("post_id")) % 5 == 0).join(terms.select("LINHA", "terms"), "LINHA")
    held = held.select("post_id", "LINHA",
                       F.array_remove("words", F.get(F.array_remove("terms", "aromata"), 0)).alias("words"))
    train = labelled.join(held.select("post_id"), "post_id", "left_anti")
    named = tagger.tag_by_name(held.select("post_id", "words"), terms)
    rest = held.select("post_id", "words").join(named.select("post_id"), "post_id", "left_anti")
    counts, line_stats = tagger.train(train)
    modelled = tagger.tag_posts(rest, counts, line_stats).select("post_id", "LINHA")
    pred = named.select("post_id", "LINHA").unionByName(modelled)
    scored = held.select("post_id", F.col("LINHA").alias("truth")).join(pred, "post_id", "left")
    n = scored.count()
    correct = scored.where(F.col("LINHA") == F.col("truth")).count()
    majority = held.groupBy("LINHA").count().agg(F.max("count")).first()[0]
    assert n > 50
    assert correct > majority


def test_tagger_name_forms_on_made_up_posts(spark):
    # Made-up company posts naming lines only as a hashtag or in part.
    posts = spark.createDataFrame(
        [("1", ["aromata", "corpoebanho", "amei"]), ("2", ["aromata", "banho", "corpo"]),
         ("3", ["aromata", "cabelo", "kit"]), ("4", ["aromata", "nada"])],
        "post_id string, words array<string>",
    )
    lines = spark.createDataFrame([("CORPO E BANHO",), ("CABELOS",), ("PERFUMARIA",)], "LINHA string")
    got = {r.post_id: (r.LINHA, r.method) for r in tagger.tag_by_name(posts, search_terms(lines)).collect()}
    assert got == {"1": ("CORPO E BANHO", "joined_name"), "2": ("CORPO E BANHO", "partial_name"),
                   "3": ("CABELOS", "partial_name")}


def test_masking_is_stable_and_hides_values(spark):
    # Made-up profile and curated rows.
    prof = spark.createDataFrame(
        [("1001", "Maria Silva", "maria_s", "2020-01-01 10:00:00", "2020-01-05 10:00:00")],
        "user_id string, name string, username string, first_seen string, last_seen string",
    ).selectExpr("user_id", "name", "username", "CAST(first_seen AS TIMESTAMP) first_seen",
                 "CAST(last_seen AS TIMESTAMP) last_seen")
    m = privacy.mask_profiles(prof, "k1").first()
    assert m.name == "M***" and "1001" not in m.user_key and "maria" not in m.username
    final = spark.createDataFrame([("maria_s", "oi @Maria_S e @joao!")], "NOME string, TEXTO string")
    f = privacy.mask_final(final, "k1").first()
    assert f.NOME == m.username
    assert "@" + m.username in f.TEXTO and "joao" not in f.TEXTO and f.TEXTO.endswith("!")
    assert privacy.mask_final(final, "k2").first().NOME != f.NOME


def test_masking_key_stays_out_of_plans(spark):
    # A made-up key and curated row.
    final = spark.createDataFrame([("maria_s", "oi @Maria_S")], "NOME string, TEXTO string")
    masked = privacy.mask_final(final, "made-up-key-4711")
    assert "4711" not in masked._jdf.queryExecution().toString()
    assert len(masked.first().NOME) == len("h_") + 64


def test_jobs_take_a_month_and_a_period(spark, folder):
    totals = {(r.LINHA, r.ANO, r.MES): r.QTD_VENDA for r in runs.sales_by_line_month(spark, folder).collect()}
    best = max(q for (_, year, month), q in totals.items() if (year, month) == ("2018", "05"))
    assert runs.period_max(spark, folder, "2018", "05").first().QTD_VENDA == best
    newest = runs.recent_mentions(spark, folder, limit=5).collect()
    assert [r["rank"] for r in newest] == [1, 2, 3, 4, 5]
