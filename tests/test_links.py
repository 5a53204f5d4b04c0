"""Anchor extraction against a brute-force parse with Python's html.parser."""

from html.parser import HTMLParser

from sales_signals.operators import links

# Made-up listing page exercising the awkward cases.
PAGE = """<html><body>
<a href="/a/blob/main/Base_2019.xlsx">one</a>
<A HREF='/a/blob/main/Base_2018.xlsx'>two</A>
<a class=x href=/a/blob/main/Old_Base_2016.xlsx>three</a>
<a data-href="/nope">no href</a>
<a title="href=/fake" href="/real?x=1&amp;y=2">four</a>
<!-- <a href="/commented">c</a> -->
<script>var s = '<a href="/scripted">s</a>';</script>
<abbr href="/not-anchor">abbr</abbr>
<a href="/a/blob/main/Base_2019.xlsx">again</a>
<a href="/a/blob/main/base_2019.xlsx">lower</a>
<a href="/a/blob/main/Base_2019.xlsx?raw=true">raw</a>
<a name="x">none</a>
</body></html>"""


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []
        self.in_script = False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value)
                    break


def brute_force(html: str) -> list[str]:
    p = _Anchors()
    p.feed(html)
    return p.hrefs


def test_extract_links_matches_html_parser(spark):
    pages = spark.createDataFrame([(1, "https://host.example/a/tree/main", PAGE), (2, "https://h/x", None)],
                                  "page_id long, url string, html string")
    got = [(r.page_id, r.position, r.href) for r in links.extract_links(pages).orderBy("page_id", "position").collect()]
    expected = [(1, i + 1, h) for i, h in enumerate(brute_force(PAGE))]
    assert got == expected
    assert "/real?x=1&y=2" in [g[2] for g in got]


def test_workbook_links_and_reconciliation(spark):
    pages = spark.createDataFrame([(1, "https://host.example/a/tree/main", PAGE)],
                                  "page_id long, url string, html string")
    wl = links.workbook_links(pages).orderBy("position").collect()
    assert [r.file_name for r in wl] == ["Base_2019.xlsx", "Base_2018.xlsx", "Old_Base_2016.xlsx", "Base_2019.xlsx"]
    assert wl[0].download_url == "https://host.example/a/blob/main/Base_2019.xlsx?raw=true"
    files = spark.createDataFrame(
        [(1, "/a/Base_2019.xlsx", "Base_2019.xlsx", ["S1"]), (2, "/a/Base_2018.xlsx", "Base_2018.xlsx", None),
         (3, "/a/Base_2017.xlsx", "Base_2017.xlsx", ["S1"])],
        "file_id long, path string, file_name string, sheet_names array<string>",
    )
    rec = {r.path: (r.link_count, r.stored, r.readable) for r in links.link_file_reconciliation(pages, files).collect()}
    assert rec == {
        "/a/Base_2019.xlsx": (2, True, True),
        "/a/Base_2018.xlsx": (1, True, False),
        "/a/Old_Base_2016.xlsx": (1, False, None),
        "/a/Base_2017.xlsx": (0, True, True),
    }


def test_quotes_within_unquoted_values(spark):
    page = """<a href=it's.html>1</a><a title=5" href=b"c.html>2</a><A HREF = 'd>e.html'>3</A><a href=>4</a><a x='>' href="f'g">5</a><a href=h/i?j=k'l>6</a>"""
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    got = [r.href for r in links.extract_links(pages).orderBy("position").collect()]
    assert got == ["it's.html", 'b"c.html', "d>e.html", "", "f'g", "h/i?j=k'l"]
