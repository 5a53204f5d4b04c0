"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame.  They wire the table readers to the operators; the operators
themselves only see DataFrames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_signals.operators import (
    approx,
    catalogue,
    conform,
    coverage,
    feed,
    forecast,
    influence,
    lag,
    links,
    marts,
    mentions,
    outliers,
    privacy,
    quality,
    ranking,
    responses,
    social,
    tagger,
    threads,
    trends,
)
from sales_signals.plans import erasure, flow, incremental, repair_load, workbook_load
from sales_signals.plans.checkpoints import stored
from sales_signals.plans.upsert import PROFILES, upsert_profiles
from sales_signals.streaming import jobs
from sales_signals.sources import tables
from sales_signals.sources.stored_sql import query_tables
from sales_signals.sources.warehouse import Warehouse, warehouse_root


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_sales(tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder))


def conform_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return conform.quarantine_bad_rows(tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder))


def sales_violations(spark: SparkSession, folder: str) -> DataFrame:
    return conform.sales_violations(tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder))


def file_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return conform.file_ingest_audit(tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_month(_sales(spark, folder)).orderBy("ANO", "MES")


def sales_by_brand_line(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_brand_line(_sales(spark, folder)).orderBy("MARCA", "LINHA")


def sales_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_brand_month(_sales(spark, folder)).orderBy("MARCA", "ANO", "MES")


def sales_by_line_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_line_month(_sales(spark, folder)).orderBy("LINHA", "ANO", "MES")


def sales_by_brand_line_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_brand_line_month(_sales(spark, folder))


def sales_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_grouping_sets(_sales(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    sales = _sales(spark, folder)
    return marts.mart_reconciliation(sales, marts.build_marts(marts.sales_by_brand_line_month(sales)))


def _line_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_by_line_month(_sales(spark, folder))


def period_max(spark: SparkSession, folder: str, year: str = ranking.YEAR, month: str = ranking.MONTH) -> DataFrame:
    return ranking.period_max(_line_month(spark, folder), year, month)


def rows_equal_period_max(spark: SparkSession, folder: str, year: str = ranking.YEAR, month: str = ranking.MONTH) -> DataFrame:
    return ranking.rows_equal_period_max(_line_month(spark, folder), year, month)


def best_selling_line(spark: SparkSession, folder: str, year: str = ranking.YEAR, month: str = ranking.MONTH) -> DataFrame:
    return ranking.best_selling_line(_line_month(spark, folder), year, month)


def best_line_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.best_line_per_month(_line_month(spark, folder)).orderBy("ANO", "MES")


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedupe_posts(tables.social_posts(spark, folder))


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    return _posts(spark, folder)


def latest_user_profiles(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Merge the observations into the stored profiles and return those."""
    wh = _job_warehouse(spark, "profiles", warehouse)
    wh.create_layers()
    upsert_profiles(wh, tables.social_users(spark, folder))
    return wh.read(PROFILES).drop("bucket")


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.search_terms(_sales(spark, folder))


def keyword_match_posts(spark: SparkSession, folder: str, line: str = "PERFUMARIA") -> DataFrame:
    return mentions.keyword_match_posts(mentions.company_feed(tables.social_posts(spark, folder)), line).select(
        "post_id", "author_id", "text", "created_at"
    )


def recent_mentions(spark: SparkSession, folder: str, line: str = "PERFUMARIA", limit: int = mentions.RECENT_LIMIT,
                    since=None, until=None) -> DataFrame:
    return mentions.recent_mentions(keyword_match_posts(spark, folder, line), limit, since, until)


def posts_with_authors(spark: SparkSession, folder: str, line: str = "PERFUMARIA") -> DataFrame:
    return mentions.posts_with_authors(recent_mentions(spark, folder, line), tables.social_users(spark, folder))


def mention_authors(spark: SparkSession, folder: str, line: str = "PERFUMARIA") -> DataFrame:
    return mentions.mention_authors(recent_mentions(spark, folder, line), tables.social_users(spark, folder))


def recent_mentions_per_line(spark: SparkSession, folder: str) -> DataFrame:
    terms = mentions.search_terms(_sales(spark, folder))
    matched = mentions.match_lines(mentions.company_feed(tables.social_posts(spark, folder)), terms)
    return mentions.recent_mentions_per_line(matched)


def _catalogs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.brand_names(spark, folder), tables.line_names(spark, folder)


def line_share_of_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.line_share_of_month(_line_month(spark, folder))


def line_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.line_month_over_month(_line_month(spark, folder))


def brand_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.brand_year_over_year(_sales(spark, folder))


def rolling_three_month_line(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rolling_three_month_line(_line_month(spark, folder))


def line_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    return trends.line_year_to_date(_line_month(spark, folder))


def top_brands_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_brands_per_line(marts.sales_by_brand_line(_sales(spark, folder)))


def line_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return trends.line_month_pivot(_line_month(spark, folder))


def weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekday_sales_profile(_sales(spark, folder))


def brand_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return trends.brand_activity_span(_sales(spark, folder))


def distinct_brands_per_line_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.distinct_brands_per_line_month(_sales(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_sales(_sales(spark, folder))


def quantity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return trends.quantity_histogram(_sales(spark, folder))


def late_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_sales_rows(_sales(spark, folder), tables.workbook_files(spark, folder))


def duplicate_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_workbook_rows(tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder))


def implausible_quantities(spark: SparkSession, folder: str, times: float = outliers.TIMES) -> DataFrame:
    return outliers.implausible_quantities(stored(_sales(spark, folder)), times)


def id_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.id_name_conflicts(_sales(spark, folder))


def unknown_catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_catalog_ids(_sales(spark, folder), *_catalogs(spark, folder))


def catalog_name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.catalog_name_mismatch(_sales(spark, folder), *_catalogs(spark, folder))


def brand_id_components(spark: SparkSession, folder: str) -> DataFrame:
    return quality.brand_id_components(_sales(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return links.extract_links(tables.listing_pages(spark, folder))


def workbook_links(spark: SparkSession, folder: str) -> DataFrame:
    return links.workbook_links(tables.listing_pages(spark, folder))


def link_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return links.link_file_reconciliation(tables.listing_pages(spark, folder), tables.workbook_files(spark, folder))


def _job_warehouse(spark: SparkSession, job: str, warehouse: str | None) -> Warehouse:
    """The named warehouse, or a fresh one under the session's warehouse
    folder so that separate job runs do not share tables."""
    if warehouse is not None:
        return Warehouse(spark, warehouse)
    return Warehouse(spark, f"{warehouse_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}")


def ingest_workbooks_to_raw(spark: SparkSession, folder: str, warehouse: str | None = None,
                            strict: bool = False) -> DataFrame:
    """Run the ingest job and return RAW.BASE as stored."""
    wh = _job_warehouse(spark, "ingest", warehouse)
    flow.ingest_to_raw(
        wh, tables.listing_pages(spark, folder), tables.workbook_files(spark, folder),
        tables.sheet_rows(spark, folder), strict=strict,
    )
    return wh.read(flow.RAW_BASE)


def scan_workbooks(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the yearly workbook files themselves into RAW.BASE; returns the loaded rows with their workbook."""
    wh = _job_warehouse(spark, "workbooks", warehouse)
    return workbook_load.load_workbooks(wh, tables.read_table(spark, folder, "raw_workbooks"))


def repair_sales_rows(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load sales with codes and names repaired from the catalogues, and build the marts from them."""
    wh = _job_warehouse(spark, "repair", warehouse)
    return repair_load.load_repaired_sales(wh, tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder), *_catalogs(spark, folder))


def _stored_marts(spark: SparkSession, folder: str, job: str, warehouse: str | None) -> Warehouse:
    """A warehouse holding the conformed sales and the four marts."""
    wh = _job_warehouse(spark, job, warehouse)
    wh.create_layers()
    wh.write(_sales(spark, folder).select(*conform.SALES_COLUMNS), flow.RAW_BASE, schema=flow.RAW_BASE_SCHEMA)
    flow.build_sales_marts(wh)
    return wh


def query_stored_tables(spark: SparkSession, folder: str, warehouse: str | None = None,
                        statement: str = ranking.LINES_AT_PERIOD_MAX, max_results: int | None = None) -> DataFrame:
    """Store the sales and their marts, and answer a SQL query that names them."""
    return query_tables(_stored_marts(spark, folder, "query", warehouse), statement, max_results)


def create_empty_table(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Set up the declared tables beside a loaded RAW.BASE and describe them as stored."""
    wh = _job_warehouse(spark, "setup", warehouse)
    wh.create_layers()
    if not wh.exists(flow.RAW_BASE):
        wh.write(_sales(spark, folder).select(*conform.SALES_COLUMNS), flow.RAW_BASE, schema=flow.RAW_BASE_SCHEMA)
    return flow.set_up_tables(wh)


def incremental_sales_refresh(spark: SparkSession, folder: str, warehouse: str | None = None,
                              cutoff: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Load the files modified before ``cutoff``, then whatever is new or changed; returns what the second load did."""
    wh = _job_warehouse(spark, "refresh", warehouse)
    rows, files = tables.sheet_rows(spark, folder), tables.workbook_files(spark, folder)
    incremental.refresh_sales(wh, rows, files.where(F.col("modified_at") < F.lit(cutoff).cast("timestamp")))
    return incremental.refresh_sales(wh, rows, files)


def load_table_replace(spark: SparkSession, folder: str, warehouse: str | None = None,
                       mode: str = "replace") -> DataFrame:
    """Write the conformed sales twice to RAW.BASE in ``mode`` and read it back."""
    wh = _job_warehouse(spark, "load", warehouse)
    wh.create_layers()
    rows = stored(_sales(spark, folder).select(*conform.SALES_COLUMNS))  # conformed once for both writes
    for _ in range(2):
        wh.write(rows, flow.RAW_BASE, mode=mode, schema=flow.RAW_BASE_SCHEMA)
    return wh.read(flow.RAW_BASE)


def build_sales_marts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Store the conformed sales as RAW.BASE, run the mart job and return
    the four stored marts stacked."""
    wh = _stored_marts(spark, folder, "marts", warehouse)
    return marts.stacked_marts(flow.read_marts(wh))


def _flow_inputs(spark: SparkSession, folder: str) -> dict:
    return dict(
        pages=tables.listing_pages(spark, folder),
        workbook_files=tables.workbook_files(spark, folder),
        sheet_rows=tables.sheet_rows(spark, folder),
        posts=tables.social_posts(spark, folder),
        users=tables.social_users(spark, folder),
    )


def sales_to_mentions(spark: SparkSession, folder: str, warehouse: str | None = None,
                      year: str = ranking.YEAR, month: str = ranking.MONTH) -> DataFrame:
    """Run the whole flow and return CURATED.FINAL."""
    wh = _job_warehouse(spark, "flow", warehouse)
    flow.run_flow(wh, **_flow_inputs(spark, folder), year=year, month=month)
    return wh.read(flow.CURATED_FINAL)


def rerun_after_stop(spark: SparkSession, folder: str, warehouse: str | None = None,
                     stop_before: str = "curate") -> DataFrame:
    """Start the flow, stop it before ``stop_before``, restart the same run
    and return CURATED.FINAL."""
    wh = _job_warehouse(spark, "rerun", warehouse)
    inputs = _flow_inputs(spark, folder)
    run_id = uuid.uuid4().hex
    try:
        flow.run_flow(wh, **inputs, run_id=run_id, stop_before=stop_before)
    except flow.FlowStopped:
        pass
    flow.run_flow(wh, **inputs, run_id=run_id)
    return wh.read(flow.CURATED_FINAL)


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return tables.social_users(spark, folder)


def user_handle_history(spark: SparkSession, folder: str) -> DataFrame:
    return social.user_handle_history(_users(spark, folder))


def handle_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return social.handle_identity_groups(_users(spark, folder))


def resolve_post_edits(spark: SparkSession, folder: str) -> DataFrame:
    return social.resolve_post_edits(tables.social_posts(spark, folder))


def orphan_posts(spark: SparkSession, folder: str) -> DataFrame:
    return social.orphan_posts(tables.social_posts(spark, folder), _users(spark, folder))


def observation_lag(spark: SparkSession, folder: str) -> DataFrame:
    return social.observation_lag(tables.social_posts(spark, folder))


def language_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return social.language_mix_by_day(tables.social_posts(spark, folder))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return social.hashtag_counts(tables.social_posts(spark, folder))


def mention_counts_by_line_day(spark: SparkSession, folder: str) -> DataFrame:
    return social.mention_counts_by_line_day(tables.social_posts(spark, folder), tables.line_names(spark, folder))


def thread_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    return threads.thread_mention_counts(
        tables.social_posts(spark, folder), tables.read_table(spark, folder, "post_links"), tables.line_names(spark, folder)
    )


def top_mention_authors(spark: SparkSession, folder: str) -> DataFrame:
    return social.top_mention_authors(
        tables.social_posts(spark, folder), tables.line_names(spark, folder), _users(spark, folder)
    )


def mentions_vs_sales(spark: SparkSession, folder: str, year: str = ranking.YEAR, month: str = ranking.MONTH) -> DataFrame:
    return social.mentions_vs_sales(
        _sales(spark, folder), tables.social_posts(spark, folder), tables.line_names(spark, folder), year, month
    )


def mention_sales_lag(spark: SparkSession, folder: str) -> DataFrame:
    return lag.mention_sales_lag(_sales(spark, folder), tables.social_posts(spark, folder), tables.line_names(spark, folder))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    return influence.author_influence(tables.social_posts(spark, folder), tables.read_table(spark, folder, "post_links"))


def flatten_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.flatten_responses(tables.search_responses(spark, folder))


def response_users(spark: SparkSession, folder: str) -> DataFrame:
    return responses.response_users(tables.search_responses(spark, folder))


def response_audit(spark: SparkSession, folder: str) -> DataFrame:
    return responses.response_audit(tables.search_responses(spark, folder))


def search_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.search_coverage_audit(tables.search_responses(spark, folder), tables.social_posts(spark, folder))


def responses_to_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return responses.responses_to_mentions(tables.search_responses(spark, folder))


def approx_distinct_authors_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_authors_by_line(tables.social_posts(spark, folder), tables.line_names(spark, folder))


def approx_quantity_percentiles_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_quantity_percentiles_by_line(_sales(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_hashtags(tables.social_posts(spark, folder))


def _stream_setup(spark: SparkSession, job: str, warehouse: str | None) -> tuple[Warehouse, str]:
    """The job's warehouse, and its checkpoint there: another run on the same warehouse goes on where this one ends."""
    wh = _job_warehouse(spark, job, warehouse)
    wh.create_layers()
    return wh, f"{wh.root}/_streams/{job}"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_conform_sheet_rows(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Stream the workbook rows through conforming into RAW.BASE."""
    wh, checkpoint = _stream_setup(spark, "stream-conform", warehouse)
    rows = jobs.table_stream(spark, tables.table_path(folder, "sheet_rows"))
    _finish(jobs.conform_sheet_rows_stream(rows, tables.workbook_files(spark, folder), wh, checkpoint,
                                           available_now=True))
    return jobs.read_conformed(wh)


def sales_trend_alerts(spark: SparkSession, folder: str, warehouse: str | None = None, drop_percent: int = 30) -> DataFrame:
    """Stream the workbook rows and return the alerts that stand at the end."""
    wh, checkpoint = _stream_setup(spark, "trend-alerts", warehouse)
    rows = jobs.table_stream(spark, tables.table_path(folder, "sheet_rows"))
    _finish(jobs.trend_alerts_stream(rows, tables.workbook_files(spark, folder), wh, checkpoint, drop_percent, available_now=True))
    return wh.read(jobs.TREND_ALERTS)


def stream_line_month_totals(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-line-month", warehouse)
    rows = jobs.table_stream(spark, tables.table_path(folder, "sheet_rows"))
    _finish(jobs.line_month_totals_stream(rows, tables.workbook_files(spark, folder), wh, checkpoint,
                                          available_now=True))
    return wh.read(flow.MART_TABLES["TABELA_4"])


def stream_mention_counts_hourly(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-hourly", warehouse)
    posts = jobs.table_stream(spark, tables.table_path(folder, "social_posts"))
    _finish(jobs.mention_counts_hourly_stream(posts, tables.line_names(spark, folder), wh, checkpoint,
                                              available_now=True))
    return wh.read(jobs.MENTIONS_HOURLY)


def stream_mention_counts_watermarked(spark: SparkSession, folder: str, warehouse: str | None = None,
                                      lateness: str = "1 day") -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-watermarked", warehouse)
    output = f"{wh.root}/CURATED/MENTIONS_HOURLY_FINAL"
    posts = jobs.table_stream(spark, tables.table_path(folder, "social_posts"))
    _finish(jobs.mention_counts_watermarked_stream(posts, tables.line_names(spark, folder), output, checkpoint,
                                                   lateness=lateness, available_now=True))
    return spark.read.parquet(output)


def stream_archive_posts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-archive", warehouse)
    posts = jobs.table_stream(spark, tables.table_path(folder, "social_posts"))
    _finish(jobs.archive_posts_stream(posts, wh, checkpoint, available_now=True))
    return wh.read(jobs.POST_ARCHIVE)


def stream_profile_upsert(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-profiles", warehouse)
    users = jobs.table_stream(spark, tables.table_path(folder, "social_users"))
    _finish(jobs.profile_upsert_stream(users, wh, checkpoint, available_now=True))
    return wh.read(PROFILES).drop("bucket")


def stream_rules_alerts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-alerts", warehouse)
    output = f"{wh.root}/CURATED/ALERTS"
    rows = jobs.table_stream(spark, tables.table_path(folder, "sheet_rows"))
    posts = jobs.table_stream(spark, tables.table_path(folder, "social_posts"))
    _finish(jobs.rules_alerts_stream(
        rows, tables.workbook_files(spark, folder), posts, tables.brand_names(spark, folder),
        tables.line_names(spark, folder), output, checkpoint, available_now=True,
    ))
    return spark.read.parquet(output)


def mask_user_fields(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Current profiles with pseudonymous ids and handles (key from the
    argument or the session's ``spark.sales_signals.mask_secret``)."""
    profiles = feed.latest_user_profiles(_users(spark, folder))
    return privacy.mask_profiles(profiles, privacy.masking_key(spark, key))


def erase_accounts(spark: SparkSession, folder: str, warehouse: str | None = None,
                   accounts: tuple[str, ...] = ("100000000000002", "1000000000000007")) -> DataFrame:
    """Store the social tables and the mentions where they are missing, and erase accounts from them."""
    wh = _job_warehouse(spark, "erase", warehouse)
    if not wh.exists(flow.CURATED_FINAL):
        flow.run_flow(wh, **_flow_inputs(spark, folder))
    for name, table in erasure.SOCIAL_TABLES.items():
        if not wh.exists(table):
            wh.write(tables.read_table(spark, folder, name), table)
    return erasure.erase_accounts(wh, list(accounts))


def line_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.line_sales_forecast(_line_month(spark, folder))


def post_line_tagger(spark: SparkSession, folder: str) -> DataFrame:
    return tagger.post_line_tagger(tables.social_posts(spark, folder), tables.line_names(spark, folder))


def post_line_tagger_labels(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Tags beside human labels; the shares of correct ones are stored as CURATED.TAGGER_SHARES."""
    wh = _job_warehouse(spark, "tagger", warehouse)
    tagged = stored(tagger.tags_against_labels(tables.read_table(spark, folder, "labelled_posts"), tables.line_names(spark, folder)))
    wh.write(tagger.correct_shares(tagged), "CURATED.TAGGER_SHARES")
    return tagged


def profile_tables(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Describe every column of every input table, and store that as CURATED.CATALOGUE."""
    wh = _job_warehouse(spark, "profile", warehouse)
    wh.write(catalogue.profile_tables({name: tables.read_table(spark, folder, name) for name in tables.INPUT_TABLES}), "CURATED.CATALOGUE")
    return wh.read("CURATED.CATALOGUE")
