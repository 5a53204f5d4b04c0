"""Small made-up inputs with answers worked out by hand."""

import datetime

from pyspark.sql import functions as F

from sales_signals.functions.cells import parse_sale_date
from sales_signals.functions.text import fold, fold_text
from sales_signals.operators import links, mentions


def test_last_dates_of_both_systems(spark):
    rows = [("2958465", 1900), ("2958466", 1900), ("2957003", 1904), ("2957004", 1904), ("99999999999", 1900), ("43800.5", 1900)]
    frame = spark.createDataFrame(rows, "cell string, system int")
    got = [r[0] for r in frame.select(parse_sale_date(F.col("cell"), F.col("system"))).collect()]
    last = datetime.date(9999, 12, 31)
    assert got == [last, None, last, None, None, datetime.date(2019, 12, 1)]


def test_column_and_driver_fold_alike(spark):
    texts = ["한국어 향수", "각 갛 힣 가", "PÊSSEGO", "\U0002f800 \U0001109a", "ﬁ ß İ", "é"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in frame.select(fold(F.col("text"))).collect()] == [fold_text(t) for t in texts]


def test_line_named_in_hangul(spark):
    when = datetime.datetime(2020, 1, 1)
    posts = spark.createDataFrame([("1", "aromata 향수 nova", "pt", when, when, "a", ["1"])] * 2, "post_id string, text string, lang string, created_at timestamp, observed_at timestamp, author_id string, edit_history_ids array<string>")
    lines = spark.createDataFrame([("향수",), ("향",), ("AROMATA",)], "LINHA string")
    matched = mentions.match_lines(mentions.company_feed(posts), mentions.search_terms(lines))
    assert sorted(r.LINHA for r in matched.collect()) == ["AROMATA", "향수"]


def test_language_filter_reaches_the_scan(spark, data_dir, capsys):
    posts = spark.read.parquet(f"{data_dir}/sf0.001/social_posts.parquet")
    mentions.company_feed(posts).explain("formatted")
    assert "EqualTo(lang,pt)" in capsys.readouterr().out


def test_hard_anchors(spark):
    # Made-up pages: scripts, broken quotes, very long tags and odd references.
    pages = [
        (1, "<script>x = '<!--'</script><a href=/one>1</a><!-- <script> --><a href='/two'>2</a>"),
        (2, '<a href="/a\nb">x</a><a href="?a=1&section=2&amp;b=&lt;&notit;&copy">y</a>'),
        (3, f'<a title="{"x" * 100_000}" data-x={"y" * 100_000} href=/long>z</a>'),
        (4, '<a href="/open>' + "text " * 20_000 + "<a href=/after>w</a>"),
    ]
    got = links.extract_links(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert [(r.page_id, r.href) for r in sorted(got, key=lambda r: (r.page_id, r.position))] == [
        (1, "/one"), (1, "/two"), (2, "/a\nb"), (2, "?a=1&section=2&b=<&notit;©"), (3, "/long"), (4, "/after"),
    ]
    paths = spark.createDataFrame([("/x/blob/main/f",), ("/x/blob/mainline/blob/main/f",), ("/x/f",), ("/x/blob/main",)], "href string")
    assert [r[0] for r in paths.select(links.stored_path(F.col("href"))).collect()] == ["/x/f", "/x/blob/mainline/f", "/x/f", "/x"]
