"""Streaming jobs fed in several batches, stopped and restarted, end equal
to the batch queries over the same rows."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sales_signals import runs
from sales_signals.functions.timecols import utc_hour_start
from sales_signals.operators import conform, feed, marts, social
from sales_signals.plans.upsert import PROFILES, upsert_profiles
from sales_signals.sources import tables
from sales_signals.sources.warehouse import Warehouse
from sales_signals.streaming import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def split_table(folder, table, target, parts=4):
    """Write the table as ``parts`` files plus a replay of the first part,
    in reverse order, so copies and out-of-order rows cross batches."""
    df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    chunks = [df.iloc[i::parts] for i in range(parts)]
    chunks.append(chunks[0].iloc[::-1])
    os.makedirs(target, exist_ok=True)
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(target, f"part-{i:03d}.parquet")
        paths.append(p)
    return chunks, paths


def feed_files(chunks, paths, upto):
    for c, p in list(zip(chunks, paths))[:upto]:
        if not os.path.exists(p):
            c.to_parquet(p, index=False)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run_twice(spark, chunks, paths, start):
    """Run with part of the files, then again after the rest arrive, on one checkpoint."""
    feed_files(chunks, paths, 2)
    start().awaitTermination()
    feed_files(chunks, paths, len(paths))
    start().awaitTermination()


def test_conform_and_line_month_stream(spark, folder, tmp_path):
    chunks, paths = split_table(folder, "sheet_rows", str(tmp_path / "in"))
    files = tables.workbook_files(spark, folder)
    ck = str(tmp_path / "ck")
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def start_conform():
        rows = jobs.table_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        return jobs.conform_sheet_rows_stream(rows, files, wh, ck, available_now=True)

    def start_totals():
        rows = jobs.table_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        return jobs.line_month_totals_stream(rows, files, wh, str(tmp_path / "ck2"), available_now=True)

    feed_files(chunks, paths, 2)
    start_conform().awaitTermination()
    start_totals().awaitTermination()
    feed_files(chunks, paths, len(paths))
    start_conform().awaitTermination()
    start_totals().awaitTermination()

    batch = conform.conform_sales(tables.sheet_rows(spark, folder), files)
    assert rows_of(jobs.read_conformed(wh)) == rows_of(batch)
    assert rows_of(wh.read("STANDARDIZED.TABELA_4")) == rows_of(marts.sales_by_line_month(batch))


def test_post_streams(spark, folder, tmp_path):
    chunks, paths = split_table(folder, "social_posts", str(tmp_path / "in"))
    lines = tables.line_names(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def start_hourly():
        posts = jobs.table_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        return jobs.mention_counts_hourly_stream(posts, lines, wh, str(tmp_path / "ck1"), available_now=True)

    def start_archive():
        posts = jobs.table_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        return jobs.archive_posts_stream(posts, wh, str(tmp_path / "ck2"), available_now=True)

    feed_files(chunks, paths, 2)
    start_hourly().awaitTermination()
    start_archive().awaitTermination()
    feed_files(chunks, paths, len(paths))
    start_hourly().awaitTermination()
    start_archive().awaitTermination()

    posts = tables.social_posts(spark, folder)
    expected = social.line_matches(posts, lines).groupBy(
        "LINHA", utc_hour_start(F.col("created_at")).alias("window_start")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("posts"))
    assert rows_of(wh.read(jobs.MENTIONS_HOURLY)) == rows_of(expected)

    archive = wh.read(jobs.POST_ARCHIVE)
    first_seen = posts.groupBy("post_id").agg(F.min("observed_at").alias("first_seen"))
    exp = feed.dedupe_posts(posts).join(first_seen, "post_id").select(
        "post_id", "author_id", "text", "lang", "created_at", "first_seen")
    assert rows_of(archive.drop("day")) == rows_of(exp)


def test_profile_upsert_stream(spark, folder, tmp_path):
    chunks, paths = split_table(folder, "social_users", str(tmp_path / "in"))
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def start():
        users = jobs.table_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        return jobs.profile_upsert_stream(users, wh, str(tmp_path / "ck"), available_now=True)

    run_twice(spark, chunks, paths, start)
    expected = feed.latest_user_profiles(tables.social_users(spark, folder))
    assert rows_of(wh.read(PROFILES).drop("bucket")) == rows_of(expected)


def test_alerts_stream_once_per_row(spark, folder, tmp_path):
    chunks, paths = split_table(folder, "sheet_rows", str(tmp_path / "rows"))
    pchunks, ppaths = split_table(folder, "social_posts", str(tmp_path / "posts"))
    out = str(tmp_path / "alerts")

    def start():
        rows = jobs.table_stream(spark, str(tmp_path / "rows"), max_files_per_trigger=1)
        posts = jobs.table_stream(spark, str(tmp_path / "posts"), max_files_per_trigger=1)
        return jobs.rules_alerts_stream(
            rows, tables.workbook_files(spark, folder), posts, tables.brand_names(spark, folder),
            tables.line_names(spark, folder), out, str(tmp_path / "ck"), available_now=True)

    feed_files(pchunks, ppaths, len(ppaths))
    run_twice(spark, chunks, paths, start)
    alerts = spark.read.parquet(out)
    assert alerts.count() == alerts.distinct().count() > 0
    rejected = alerts.where("rule = 'rejected_row'").count()
    batch_rejected = conform.quarantine_bad_rows(
        tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder)).count()
    assert rejected == batch_rejected


def test_alerts_equal_those_of_the_whole_table(spark, folder, tmp_path):
    chunks, paths = split_table(folder, "sheet_rows", str(tmp_path / "in"))
    files, wh = tables.workbook_files(spark, folder), Warehouse(spark, str(tmp_path / "wh"))

    def start():
        rows = jobs.table_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        return jobs.trend_alerts_stream(rows, files, wh, str(tmp_path / "ck"), available_now=True)

    run_twice(spark, chunks, paths, start)
    totals = marts.sales_by_line_month(conform.conform_sales(tables.sheet_rows(spark, folder), files))
    got = rows_of(wh.read(jobs.TREND_ALERTS))
    month = {(r.LINHA, int(r.ANO) * 12 + int(r.MES) - 1): r.QTD_VENDA for r in totals.collect()}
    expected = []
    for (line, at), before in month.items():
        total = month.get((line, at + 1), 0)
        if before > 0 and at < max(m for _, m in month) and (total <= 0 or 10 * (before - total) >= 3 * before):
            expected.append((line, f"{(at + 1) // 12:04}", f"{(at + 1) % 12 + 1:02}", "drop" if total > 0 else "stopped", total, before))
    assert got == sorted(expected, key=repr) and got


def test_small_upsert_leaves_other_partitions(spark, folder, tmp_path):
    users, wh = tables.social_users(spark, folder), Warehouse(spark, str(tmp_path / "wh"))
    upsert_profiles(wh, users)
    before = set(wh.read(PROFILES).inputFiles())
    one = users.where(users.user_id == users.first().user_id)
    upsert_profiles(wh, one.withColumn("username", F.lit("renamed")).withColumn("observed_at", F.expr("observed_at + interval 10 years")))
    after = set(wh.read(PROFILES).inputFiles())
    assert len(before - after) == len(after - before) == 1 and len(before & after) > 10
    assert wh.read(PROFILES).where("username = 'renamed'").count() == 1
    assert wh.read(PROFILES).count() == users.select("user_id").distinct().count()


def test_second_run_on_a_warehouse_takes_new_files(spark, data_dir, tmp_path):
    """Each job run on one folder and then on another ends as one run over both."""
    first, second = (os.path.join(data_dir, scale) for scale in ("sf0.001", "sf0.01"))
    both = lambda table: tables.read_table(spark, first, table).unionByName(tables.read_table(spark, second, table))
    wh = lambda job: str(tmp_path / job)
    for folder in (first, second):
        profiles = runs.stream_profile_upsert(spark, folder, wh("profiles"))
        archive = runs.stream_archive_posts(spark, folder, wh("archive"))
        conformed = runs.stream_conform_sheet_rows(spark, folder, wh("conform"))
        hourly = runs.stream_mention_counts_hourly(spark, folder, wh("hourly"))
    assert rows_of(profiles) == rows_of(feed.latest_user_profiles(both("social_users")))
    assert archive.count() == both("social_posts").select("post_id").distinct().count()
    # A row number of a file counts as it came first, whether it was valid or not.
    key = ["file_id", "row_num"]
    valid, rejected = runs.conform_sales(spark, first).select(key), runs.quarantine_bad_rows(spark, first).select(key)
    later = runs.conform_sales(spark, second).select(key).join(valid.union(rejected), key, "left_anti")
    assert rows_of(conformed.select(key)) == rows_of(valid.union(later))
    posts, more = (tables.social_posts(spark, folder) for folder in (first, second))
    known = posts.where("lang = 'pt' and text is not null")
    matched = social.line_matches(posts.unionByName(more.join(known, "post_id", "left_anti")), tables.line_names(spark, first))
    assert hourly.agg(F.sum("posts")).first()[0] == matched.count()
