"""Tests for physical plans: scans, broadcast joins and skew handling."""

import random
import statistics
from datetime import date

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    raise_error,
    sequence,
    spark_partition_id,
)

from ledgerlens import Ledger, LedgerStore, open_ledger
from ledgerlens.operators import search
from ledgerlens.operators.casework import work_list
from ledgerlens.operators.reports import queries as reports
from ledgerlens.operators.views import queries as views
from ledgerlens.operators.views import role_reports
from ledgerlens.plans import running, skew
from ledgerlens.plans.sizing import MAX_GROUP_ROWS_CONF
from tests.support import (
    AWKWARD,
    SUPPLIED,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    make_transfer,
)

ROWS = 8 * running.SLICE_ROWS


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).agg(count("x")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def flood(spark):
    """Return a skewed DataFrame: 90% of rows have key 0, and all have the same time. AQE is off to keep the planned partitioning."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF, 10_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    columns = ["if(id % 10 = 0, id, 0) AS key", "id AS transaction_id", "0L AS tick"]
    return session.range(ROWS).selectExpr(*columns)


def test_running_sum_distributes_skewed_key_and_stays_exact(flood):
    result_df = running.with_running_aggregates(
        flood, ["key"], running.ledger_order(), x=(F.sum, lit(1))
    )
    expected = expr("if(key = 0, transaction_id - transaction_id div 10 + 1, 1)")
    assert result_df.filter(col("x") != expected).isEmpty()
    assert largest_task_share(result_df) < 0.5


def test_skew_aware_join_distributes_skewed_key_without_dropping_rows(flood):
    lookup_df = flood.sparkSession.range(ROWS).select(
        col("id").alias("key"), lit(1).alias("x")
    )
    joined_df = skew.skew_aware_join(flood, lookup_df, ["key"])
    assert joined_df.count() == ROWS and largest_task_share(joined_df) < 0.3
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_group_totals_keep_skewed_group_distributed(flood):
    totals_df = skew.with_group_totals(flood, ["key"], x=count("*"))
    assert set(collect_rows(totals_df.select("x").distinct())) == {
        (1,),
        (ROWS - ROWS // 10,),
    }
    assert largest_task_share(totals_df) < 0.3


def test_work_list_applies_group_limit_before_shuffle(flood):
    plan = get_physical_plan(
        work_list.top_accounts_per_detector(
            flood.toDF("detector", "strength", "account_id")
        )
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.top_illicit_banks,
        reports.illicit_currency_usage,
        reports.illicit_rule_comparison,
        reports.country_corridors,
        reports.account_daily_balance,
        views.view_compliance_officer,
        views.teller_fx_fees,
    ],
)
def test_plan_scans_transfers_once_and_avoids_slow_operators(spark, folders, query):
    plan = get_physical_plan(query(spark, folders[SUPPLIED]))
    assert plan.count("transfers.parquet") == 1
    for slow_operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert slow_operator not in plan


def test_predicates_and_projections_are_pushed_down(spark, folders):
    volume_plan = get_physical_plan(reports.currency_volume(spark, folders[SUPPLIED]))
    assert (
        "GreaterThanOrEqual(txn_time" in volume_plan
        and "source_account" not in volume_plan
    )
    assert "In(source_account" in get_physical_plan(
        views.deposit_history(spark, folders[SUPPLIED])
    )
    assert "Equal(pattern_id,11)" in get_physical_plan(
        views.auditor_illicit_fx(spark, folders[SUPPLIED])
    )


def test_report_on_latest_partitions_handles_outlier_future_date(
    spark, ledger_of, tmp_path
):
    daily_transfers = [make_transfer(n, 24 * n, "A", "B") for n in [*range(12), 99_999]]
    store = LedgerStore(spark, str(tmp_path))
    report_calls = []
    store.import_tables(ledger_of(transfers=daily_transfers), "transfers")

    def get_latest_ids(limit: int) -> list[int]:
        def build_report(ledger):
            report_calls.append(limit)
            return ledger.transfers.orderBy(role_reports.newest_first()).limit(limit)

        latest_df = role_reports.run_on_latest_partitions(
            store.snapshot(), build_report, limit
        )
        return [
            transaction_id
            for (transaction_id,) in collect_rows(latest_df, "transaction_id")
        ]

    assert get_latest_ids(3) == [99_999, 11, 10] and get_latest_ids(10) == [
        99_999,
        *range(11, 2, -1),
    ]
    assert report_calls == [3, 10, 10]


def test_many_skewed_keys_are_each_split_by_row_count(flood):
    count_expr = (
        "CASE WHEN id = 0 THEN 1e9 WHEN id <= 12000 THEN 2e4 ELSE 1 END AS count"
    )
    counts_df = flood.sparkSession.range(13_000).selectExpr("id", count_expr)
    splits_by_key = dict(
        collect_rows(
            counts_df.select(
                "id", skew.heavy_groups_from_counts(counts_df, ["id"]).pieces
            )
        )
    )
    assert splits_by_key[0] >= 16 and {
        splits_by_key[key] for key in range(1, 12_001)
    } == {2}
    assert sum(splits_by_key[key] == 1 for key in range(12_001, 13_000)) > 900


def test_groupings_that_include_sampled_key_reuse_its_sample(flood):
    failing_df = flood.withColumn("key", raise_error("sampled again").cast("long"))
    with skew.sharing_sample(flood, "key"):
        heavy_groups = skew.find_heavy_groups(failing_df, ["key", "tick"])
        assert skew.find_heavy_groups(flood, ["transaction_id"]) is None
    assert collect_rows(
        flood.filter("key < 99").filter(heavy_groups.test).select("key").distinct()
    ) == [(0,)]
    assert skew.find_heavy_groups(flood.filter("key > 0"), ["key"]) is None


def test_lookup_tables_are_broadcast_only_within_size_threshold(
    spark, split_spark, folders
):
    assert "SortMergeJoin" not in get_physical_plan(
        views.view_source_customer(spark, folders[AWKWARD])
    )
    assert "Broadcast" not in get_physical_plan(
        views.view_source_customer(split_spark, folders[AWKWARD])
    )


def test_date_filter_on_stored_ledger_uses_partition_pruning(spark, folders, tmp_path):
    source = open_ledger(spark, folders[AWKWARD])
    store = LedgerStore(spark, str(tmp_path))
    store.import_tables(source, "transfers")
    date_range = date(2022, 9, 3), date(2022, 9, 4)
    actual_df, expected_df = (
        search.filter_between_days(x.transfers, *date_range)
        for x in (store.snapshot(), source)
    )
    (partition_filters,) = [
        line
        for line in get_physical_plan(actual_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert "txn_date" in partition_filters
    assert_rows_equal(
        collect_rows(actual_df, *expected_df.columns), collect_rows(expected_df)
    )


def test_partition_with_many_dest_accounts_is_written_with_bloom_filter(
    spark, ledger_of, tmp_path
):
    seed_df = ledger_of(transfers=[make_transfer(0, 0, "A", "B")]).transfers
    transfers_df = seed_df.withColumn(
        "transaction_id", explode(sequence(lit(1), lit(5000)))
    )
    transfers_df = transfers_df.withColumn("dest_account", F.hex("transaction_id"))
    LedgerStore(spark, str(tmp_path)).import_tables(
        Ledger.of(transfers=transfers_df), "transfers"
    )
    bloom_filter_columns = duckdb.sql(
        f"SELECT DISTINCT path_in_schema FROM parquet_metadata('{tmp_path}/**/*.parquet')"
        " WHERE bloom_filter_length > 0"
    )
    assert bloom_filter_columns.fetchall() == [("dest_account",)]


def test_repeated_lookup_recovers_from_lost_cache_blocks(flood):
    session = flood.sparkSession
    keys_df = session.range(0, 30, 10).toDF("key")
    with skew.repeated_lookup(flood, ["key"]) as join:
        initial_count = join(keys_df).count()
        for rdd_id in session.sparkContext._jsc.getPersistentRDDs().keys():
            session.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
        assert join(keys_df).count() == initial_count == ROWS - ROWS // 10 + 2
