"""Jobs on a cluster whose session has only Spark's own settings."""

from types import SimpleNamespace

import pytest

from sales_signals import runs
from sales_signals.operators import privacy

JOBS = [
    "build_sales_marts",
    "create_empty_table",
    "incremental_sales_refresh",
    "ingest_workbooks_to_raw",
    "latest_user_profiles",
    "erase_accounts",
    "load_table_replace",
    "post_line_tagger_labels",
    "profile_tables",
    "query_stored_tables",
    "rerun_after_stop",
    "repair_sales_rows",
    "sales_trend_alerts",
    "sales_to_mentions",
    "scan_workbooks",
    "stream_archive_posts",
    "stream_conform_sheet_rows",
    "stream_line_month_totals",
    "stream_mention_counts_hourly",
    "stream_mention_counts_watermarked",
    "stream_profile_upsert",
    "stream_rules_alerts",
]


class Opened(Exception):
    """Stops a job once it names its warehouse."""


@pytest.mark.parametrize("job", JOBS)
def test_tables_go_to_the_shared_warehouse(monkeypatch, job):
    def opened(spark, root):
        raise Opened(root)

    monkeypatch.setattr(runs, "Warehouse", opened)
    settings = {"spark.sql.warehouse.dir": "hdfs:///shared/tables"}
    spark = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="spark://cluster:7077"))
    with pytest.raises(Opened, match="^hdfs:///shared/tables/sales_signals/"):
        getattr(runs, job)(spark, "hdfs:///inputs")


def test_a_session_without_a_key_gets_one_of_its_own():
    settings = {}
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    spark = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="spark://cluster:7077"))
    with pytest.warns(UserWarning, match="this session only"):
        key = privacy.masking_key(spark)
    assert len(key) == 32 and privacy.masking_key(spark) == key
