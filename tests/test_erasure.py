"""Erasing accounts from stored social data; accounts, posts and responses are made up for the test."""

import json

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from sales_signals.plans import erasure, flow
from sales_signals.sources.warehouse import Warehouse


def body(posts, users=(), **more):
    data = [{"id": i, "author_id": a, "text": f"text {i} é"} if a else {"id": i} for i, a in posts]
    ends = {"newest_id": posts[0][0], "oldest_id": posts[-1][0]} if posts else {}
    return json.dumps({"data": data, "includes": {"users": [{"id": u, "name": None} for u in users]}, "meta": {"result_count": len(posts), **ends}, **more}, ensure_ascii=False)


BODIES = {
    1: body([("p1", "a"), ("p2", "b"), ("p3", None)], ["a", "b"], extra=[1, {"kept": 2.5}]),
    2: body([("p2", "b")], ["b"]),
    3: '{"data":[{"id":"p1","author_id":"a"}',  # cut off
    4: None,
    5: body([("p4", "a")], ["a"]),
    6: body([("p4", "a")], ["a"]),
    7: body([("p9", "b")], ["a"]),
    8: '[{"data":[{"id":"p1","author_id":"a"}]}]',
}


def store(spark, folder):
    wh = Warehouse(spark, str(folder))
    wh.write(spark.createDataFrame([("a", "anna"), ("a", "anna2"), ("b", "ben"), (None, "x"), ("b", "ben")], "user_id string, username string"), "RAW.SOCIAL_USERS")
    posts = [("p1", "a", "hello"), ("p1", "a", "hello"), ("p2", "b", "hello"), ("p3", "a", "bye"), ("p4", None, "?"), (None, "a", "no id"), (None, None, None)]
    wh.write(spark.createDataFrame(posts, "post_id string, author_id string, text string"), "RAW.SOCIAL_POSTS")
    links = [("p1", "quoted", "p2"), ("p2", "quoted", "p4"), ("p2", "replied_to", None), ("p2", "replied_to", "p9"), ("p2", "quoted", "p4")]
    wh.write(spark.createDataFrame(links, "post_id string, kind string, target_id string"), "RAW.POST_LINKS")
    responses = spark.createDataFrame([(i, None, b) for i, b in BODIES.items()], "response_id long, fetched_at timestamp, body string")
    wh.write(responses, "RAW.SEARCH_RESPONSES")
    wh.write(spark.createDataFrame([("anna", "hello"), ("ben", "hello"), ("anna", "older text")], flow.FINAL_SCHEMA), flow.CURATED_FINAL, schema=flow.FINAL_SCHEMA)
    return wh


def figures(report):
    return {r.table_name: (r.rows_before, r.removed, r.changed) for r in report.collect()}


def test_accounts_leave_no_trace(spark, tmp_path):
    wh = store(spark, tmp_path)
    got = figures(erasure.erase_accounts(wh, ["a", "nobody"]))
    assert got == {"social_users": (5, 2, 0), "social_posts": (7, 5, 0), "post_links": (5, 3, 0), "search_responses": (8, 0, 4)}
    assert {r.user_id for r in wh.read("RAW.SOCIAL_USERS").collect()} == {"b", None}
    assert {r.post_id for r in wh.read("RAW.SOCIAL_POSTS").collect()} == {"p2", None}
    assert {(r.NOME, r.TEXTO) for r in wh.read(flow.CURATED_FINAL).collect()} == {("ben", "hello"), ("anna", "older text")}
    left = {r.response_id: r.body for r in wh.read("RAW.SEARCH_RESPONSES").collect()}
    assert {i for i in BODIES if left[i] == BODIES[i]} == {2, 3, 4, 8}
    assert json.loads(left[1]) == json.loads(body([("p2", "b")], ["b"], extra=[1, {"kept": 2.5}]))
    assert json.loads(left[5]) == json.loads(left[6]) == json.loads(body([]))
    assert json.loads(left[7]) == json.loads(body([("p9", "b")]))
    for table in erasure.SOCIAL_TABLES.values():
        assert len(list((tmp_path / table.replace(".", "/")).glob("v=*"))) == 1

    versions = {t: wh.version(t) for t in wh.tables()}
    again = figures(erasure.erase_accounts(wh, ["a", "nobody"]))
    assert all(n[1:] == (0, 0) for n in again.values()) and versions == {t: wh.version(t) for t in wh.tables()}
    assert all(n[1:] == (0, 0) for n in figures(erasure.erase_accounts(wh, [])).values())


def test_versions_of_earlier_runs_are_named_and_stay(spark, tmp_path):
    store(spark, tmp_path)
    with pytest.raises(erasure.OlderVersionsLeft, match="SOCIAL_USERS/v=1"):
        erasure.erase_accounts(Warehouse(spark, str(tmp_path)), ["a"])
    assert (tmp_path / "RAW/SOCIAL_USERS/v=1").exists()


def test_posts_are_read_three_times(spark, tmp_path, monkeypatch):
    """To find the accounts' posts, to take their texts and count them, and to store the others."""
    wh, read = store(spark, tmp_path), []
    write, first = DataFrameWriter.parquet, DataFrame.first

    def noted_write(writer, path):
        read.append(writer._df.inputFiles())
        write(writer, path)

    def noted_first(frame):
        read.append(frame.inputFiles())
        return first(frame)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted_write)
    monkeypatch.setattr(DataFrame, "first", noted_first)
    erasure.erase_accounts(wh, ["a"])
    assert sum(any("SOCIAL_POSTS" in name for name in files) for files in read) == 3


def test_empty_tables_have_nothing_to_erase(spark, tmp_path):
    wh = store(spark, tmp_path)
    fresh = Warehouse(spark, str(tmp_path / "empty"))
    for name in wh.tables():
        fresh.write(wh.read(name).limit(0), name)
    assert set(figures(erasure.erase_accounts(fresh, ["a"])).values()) == {(0, 0, 0)}
    assert {fresh.version(name) for name in fresh.tables()} == {1}
