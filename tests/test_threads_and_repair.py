"""Threads against a union-find version, and the repair of codes and names on small rows."""

import datetime
import os
from collections import Counter, defaultdict

import pytest

from sales_signals import runs
from sales_signals.operators import repair, threads
from sales_signals.plans import flow
from sales_signals.sources.warehouse import Warehouse
from tests.brute import UnionFind, read, words

DAY = datetime.date(2019, 12, 1)


def expected_threads(folder):
    links, posts = read(folder, "post_links"), read(folder, "social_posts").sort_values("observed_at").drop_duplicates("post_id", keep="last")
    tied = UnionFind()
    for post, target in zip(links.post_id, links.target_id):
        if isinstance(target, str):
            tied.union(post, target)
    for post in posts.post_id:
        tied.find(post)
    smallest = {}
    for node in list(tied.parent):
        root = tied.find(node)
        smallest[root] = min(smallest.get(root, node), node, key=int)
    sizes, named = Counter(smallest[tied.find(p)] for p in posts.post_id), Counter()
    lines = {line: words(line) | {"aromata"} for line in read(folder, "line_names").LINHA}
    for post, text, lang in zip(posts.post_id, posts.text, posts.lang):
        if lang == "pt" and isinstance(text, str):
            found = words(text)
            named.update((smallest[tied.find(post)], line) for line, needed in lines.items() if needed <= found)
    return sorted((thread, line, n, sizes[thread]) for (thread, line), n in named.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_threads_equal_union_find(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert sorted(map(tuple, runs.thread_mention_counts(spark, path).collect())) == expected_threads(path)


def test_a_long_thread_through_deleted_posts(spark):
    posts = spark.createDataFrame([(str(i),) for i in range(100, 400, 2)], "post_id string")
    links = spark.createDataFrame([(str(i + 1), str(i)) for i in range(99, 399)] + [("104", None), ("104", "103")], "post_id string, target_id string")
    assert {r.thread.id for r in threads.post_threads(posts, links).collect()} == {"99"}
    assert {r.thread.id for r in threads.post_threads(posts, links.limit(0)).collect()} == {str(i) for i in range(100, 400, 2)}


def test_the_name_decides_before_the_code(spark):
    files = spark.createDataFrame([(1, "Base_2019.xlsx", 1900, ["S"])], "file_id long, file_name string, date_system int, sheet_names array<string>")
    brands = spark.createDataFrame([(1, "ÁGUA"), (2, "SOL"), (3, "LUA"), (4, "Lua")], "ID_MARCA long, MARCA string")
    lines = spark.createDataFrame([(7, "CORPO E BANHO")], "ID_LINHA long, LINHA string")
    cells = [  # made-up rows: brand code and name, line code and name, quantity
        ("1", "ÁGUA", "7", "CORPO E BANHO", "2"),
        ("2", " água ", "7", "CORPO E BANHO", "2"),  # the name wins over the code
        ("4", "LUA", "7.0", None, "3"),  # two entries have the name, so the code decides
        (None, "LUA", "7", "CORPO E BANHO", "3"),
        ("x", None, "7", "CORPO E BANHO", "3"),
        ("2", "NADA", "999", "corpo e banho", "-1"),
        ("2", "SOL", "999", "CORPO", "5"),
        ("2", "SOL", "7", "CORPO E BANHO", "many"),
    ]
    rows = [(1, "S", i, *row[:4], "2019-12-01", row[4]) for i, row in enumerate(cells)]
    sheet = spark.createDataFrame(rows + rows[:2], "file_id long, sheet string, row_num long, ID_MARCA string, MARCA string, ID_LINHA string, LINHA string, DATA_VENDA string, QTD_VENDA string")
    matched = repair.matched_rows(sheet, files, brands, lines)
    got = {r.row_num: tuple(r)[2:] for r in repair.repaired_sales(matched).collect()}
    line = (7, "CORPO E BANHO", DAY)
    assert got == {0: (1, "ÁGUA", *line, 2, False), 1: (1, "ÁGUA", *line, 2, True), 2: (4, "Lua", *line, 3, True), 5: (2, "SOL", *line, -1, True)}
    assert {(r.row_num, r.missing) for r in repair.unmatched_rows(matched).collect()} == {(3, "MARCA"), (4, "MARCA"), (6, "LINHA")}


def test_marts_hold_the_repaired_sales(spark, data_dir, tmp_path):
    repaired = runs.repair_sales_rows(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path))
    wh = Warehouse(spark, str(tmp_path))
    total = sum(r.QTD_VENDA for r in repaired.collect())
    assert [sum(r.QTD_VENDA for r in mart.collect()) for mart in flow.read_marts(wh).values()] == [total] * 4
    names = {r.LINHA for r in wh.read(flow.MART_TABLES["TABELA_4"]).collect()}
    assert names <= set(read(os.path.join(data_dir, "sf0.001"), "line_names").LINHA)
    assert wh.exists(flow.RAW_QUARANTINE)
