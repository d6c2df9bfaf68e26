"""Tests for how much intermediate data the larger jobs materialize, shuffle and hold per task."""

import re
from collections import Counter, namedtuple

import pytest
from pyspark.sql import DataFrameWriter

from ledgerlens import open_ledger
from ledgerlens.jobs import queries as jobs
from ledgerlens.jobs import requests
from ledgerlens.operators.casework import evaluation
from ledgerlens.operators.detectors import layering, long_cycles
from ledgerlens.operators.learning import transfer_models
from ledgerlens.operators.network import groups, taint, tracing
from ledgerlens.plans import sieve, skew
from ledgerlens.plans.scratch import ScratchTable
from ledgerlens.plans.sizing import MAX_GROUP_ROWS_CONF
from ledgerlens.streaming import alerts, inbox
from tests.support import get_physical_plan, collect_rows, make_transfer, write_tables

Stored = namedtuple("Stored", "types count plan")


@pytest.fixture
def session(spark):
    """Return an isolated session with automatic broadcast joins disabled."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return isolated_session


@pytest.fixture
def opened(session, tmp_path):
    return lambda rows, **tables: open_ledger(
        session, write_tables(tmp_path, transfers=rows, **tables)
    )


@pytest.fixture
def stored(session, monkeypatch):
    """Return a function that lists the scratch tables written by `session` that have a given column."""
    tables, original_init = [], ScratchTable.__init__

    def recording_init(self, df, **metrics):
        original_init(self, df, **metrics)
        if df.sparkSession is session:
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            tables.append(Stored(dict(df.dtypes), self.count, plan))

    monkeypatch.setattr(ScratchTable, "__init__", recording_init)
    return lambda column: [table for table in tables if column in table.types]


def path(first_id: int, accounts, **overrides) -> list[dict]:
    """Build a chain of transfers from each account to the next, one hour apart."""
    edges = enumerate(zip(accounts, accounts[1:]))
    return [
        make_transfer(first_id + hour, hour, *edge, **overrides) for hour, edge in edges
    ]


def test_tracing_joins_cached_payments_first(opened, stored):
    ledger = opened([*path(0, "XA", pattern_id=15), *path(1, "ABCAD")])
    traced = collect_rows(
        tracing.trace_illicit_funds(ledger.transfers), "transaction_id", "hops"
    )
    assert sorted(traced) == [(1, 1), (2, 2), (3, 3), (4, 1)]
    plans_above_cache = [
        level.plan.partition("InMemoryRelation")[0] for level in stored("hops")
    ]
    innermost_joins = [re.findall("Join .*", plan)[-1] for plan in plans_above_cache]
    assert len(innermost_joins) == 4 and all(
        "source_account" in join for join in innermost_joins
    )


def test_circular_flow_groups_propagate_integer_labels_on_trimmed_graph(opened, stored):
    acyclic_chains = [
        row
        for n in range(1, 30)
        for row in path(10 * n, [f"p{n}", f"q{n}", f"r{n}", "Z"])
    ]
    groups_df = groups.find_circular_flow_groups(
        opened([*path(0, "ABCA"), *acyclic_chains]).transfers
    )
    assert dict(collect_rows(groups_df, "account_id", "group_id")) == dict.fromkeys(
        "ABC", "A"
    )
    assert {(state.types["label"], state.count) for state in stored("label")} == {
        ("bigint", 6)
    }


def generate_dead_end_paths() -> list[dict]:
    return [
        row
        for n in range(1, 30)
        for row in path(10 * n, [f"{prefix}{n}" for prefix in "pqrs"])
    ]


def test_long_cycle_search_prunes_dead_ends(opened, stored):
    cycles_df = long_cycles.find_long_cycles(
        opened([*path(0, "ABA"), *generate_dead_end_paths()]).transfers
    )
    assert collect_rows(cycles_df, "transaction_id", "hops") == [(0, 2)]
    assert [table.count for table in stored("source_rank")] == [2]


def count_grouping_tasks(session, size: int, detector) -> int:
    """Return the number of shuffle partitions a detector plans for a ledger of `size` transfers."""
    transfers_df = session.range(size).selectExpr(
        "id AS transaction_id",
        "cast(timestamp_seconds(id) AS timestamp_ntz) AS txn_time",
        "string(id) AS source_account",
        "string(id + 1) AS dest_account",
        "cast(id AS decimal(20,2)) AS amount_sent",
        "string(id % 9) AS currency_sent",
    )
    with skew.sharing_sample(session.range(1).toDF("account_id"), "account_id"):
        plan = get_physical_plan(detector(transfers_df))
    return int(re.search(r"(\d+)\), REPARTITION", plan)[1])


def test_taint_tracing_skips_payments_from_zero_balance(opened, stored):
    overdrawn = [make_transfer(n, n, "A", "Z") for n in range(10, 60)]
    chain = [*path(0, "XA", pattern_id=15), make_transfer(1, 1, "A", "B", "200")]
    shares_df = taint.compute_tainted_balances(opened([*chain, *overdrawn]).transfers)
    expected = {"X": 0, "A": 1, "B": 0.5, "Z": 0}
    assert dict(
        collect_rows(shares_df, "account_id", "tainted_received_share")
    ) == pytest.approx(expected)
    assert [table.count for table in stored("receipt")] == [1]


def test_replay_writes_batches_without_partition_by(session, tmp_path, monkeypatch):
    original_partition_by = DataFrameWriter.partitionBy

    def guarded_partition_by(writer, *columns):
        assert writer._df.sparkSession is not session
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", guarded_partition_by)
    reader = session.read.option("recursiveFileLookup", True)
    batches = inbox.replay_in_waves(session.range(9), "id", str(tmp_path / "inbox"))
    ids_after_batch = [
        sorted(row_id for (row_id,) in collect_rows(reader.parquet(batch)))
        for batch in batches
    ]
    assert ids_after_batch == [list(range(size)) for size in (3, 6, 9)]


def test_micro_batch_copies_history_only_for_affected_groups(opened, stored, tmp_path):
    first_batch = [make_transfer(n, 2, f"m{n}", f"z{n}", "900") for n in range(50)]
    second_batch = [make_transfer(n, 240, f"m{n}", f"z{n}") for n in range(50, 99)]
    transfers_df = opened(
        [*first_batch, *second_batch, make_transfer(99, 1, "A", "m7", "1000")]
    ).transfers
    job = alerts.RapidMovementAlerts(transfers_df.sparkSession, str(tmp_path / "job"))
    job.absorb(job.prepare(transfers_df.filter("transaction_id < 50")), "stream-0")
    job.absorb(job.prepare(transfers_df.filter("transaction_id >= 50")), "stream-1")
    assert collect_rows(job.read(), "in_transaction_id", "out_transaction_id") == [
        (99, 7)
    ]
    assert [table.count for table in stored("amount")] == [1]


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(session):
    rows_df = session.range(100_000)
    keys_df = session.range(0, 100_000, 100)
    candidates = set(collect_rows(sieve.prefilter_by_bitmap(rows_df, keys_df)))
    assert candidates >= set(collect_rows(keys_df)) and len(candidates) < 1100
    assert sorted(collect_rows(sieve.semi_join_keys(rows_df, keys_df))) == collect_rows(
        keys_df
    )


def test_fan_alert_partition_count_scales_with_input_size(session, tmp_path):
    job = alerts.FanAlerts(session, str(tmp_path))

    def detect(transfers_df):
        return job.evaluate(job.entries(transfers_df))

    small_count, large_count = (
        count_grouping_tasks(session, size, detect) for size in (10**8, 10**9)
    )
    assert large_count == pytest.approx(10 * small_count, rel=0.02)


def test_recent_activity_enriches_only_returned_transfers(session, opened, stored):
    ledger = opened([make_transfer(n, n, "AB"[n % 2], "Z") for n in range(40)])
    requests_df = session.sql(
        "SELECT 'both' AS request_id, explode(array('A', 'B')) AS account_id"
    )
    activity_df = requests._get_recent_activity(ledger, requests_df)
    assert dict(collect_rows(activity_df, "position", "transaction_id")) == {
        n: 40 - n for n in range(1, 11)
    }
    assert [table.count for table in stored("form_of_payment")] == [10]


def test_features_do_not_materialize_bank_names(opened, stored):
    ledger = opened(path(0, "AB"), banks=[("001", "First", "USA")])
    features_df = transfer_models.illicit_features(ledger)
    assert collect_rows(features_df, "source_bank_country", "dest_bank_country") == [
        ("USA", "USA")
    ]
    assert not stored("source_bank_name") and not stored("dest_bank_name")


def test_scatter_gather_ranks_only_forwarded_payments(opened, stored):
    scheme = [row for n in range(4) for row in path(2 * n, ["A", f"m{n}", "C"])]
    not_forwarded = [make_transfer(n, 0, "A", f"z{n}") for n in range(10, 60)]
    result_df = layering.find_scatter_gather(
        opened([*scheme, *not_forwarded]).transfers
    )
    assert [row[:3] for row in collect_rows(result_df)] == [("A", "C", 4)]
    assert {table.count for table in stored("periods")} == {8}


@pytest.mark.parametrize("has_hub", [False, True])
def test_skew_aware_join_exceeds_default_partition_count_for_large_input(
    session, has_hub
):
    session.conf.set(MAX_GROUP_ROWS_CONF, 10)
    lookup_df = session.range(5).selectExpr("id AS key", "id * 2 AS value")
    rows_df = (
        session.range(10**7)
        .filter("id % 1000000 < 7")
        .selectExpr("id % 1000000 AS key")
    )
    with skew.sharing_sample(
        session.range(100 if has_hub else 1).selectExpr("3L AS key"), "key"
    ):
        joined_df = skew.skew_aware_join(rows_df, lookup_df, ["key"], "left")
    assert re.findall(
        r"hashpartitioning\(.*?(\d+)\), ", get_physical_plan(joined_df)
    ) == ["5", "5"]
    expected = [(key, 2 * key if key < 5 else None) for key in range(7)]
    assert Counter(collect_rows(joined_df)) == dict.fromkeys(expected, 10)


def test_affected_groups_are_repartitioned_before_aggregation(opened, stored, tmp_path):
    transfers_df = opened(
        [make_transfer(n, 12, "A", f"z{n}") for n in range(8)]
    ).transfers
    job = alerts.FanAlerts(transfers_df.sparkSession, str(tmp_path / "job"))
    job.absorb(job.prepare(transfers_df.filter("transaction_id < 4")), "stream-0")
    job.absorb(job.prepare(transfers_df.filter("transaction_id >= 4")), "stream-1")
    assert (
        collect_rows(job.read(), "account_id", "direction", "counterparties")
        == [("A", "out", 8)] * 4
    )
    [affected_groups] = [
        table for table in stored("direction") if tuple(table.types) == job.group
    ]
    assert "RepartitionByExpression" in affected_groups.plan.partition("Aggregate")[2]


def add_pattern_labels(transfers_df):
    return transfers_df.selectExpr("*", "transaction_id % 20 AS pattern_id")


def generate_account_ids(session, size: int):
    return session.range(size).selectExpr("string(id) AS account_id")


def test_implicated_flag_join_partition_count_scales_with_input_size(session):
    def flag_accounts(transfers_df):
        return evaluation.add_implicated_flag(
            generate_account_ids(session, 5), add_pattern_labels(transfers_df)
        )

    small_count, large_count = (
        count_grouping_tasks(session, size, flag_accounts) for size in (10**8, 10**9)
    )
    assert large_count == pytest.approx(10 * small_count, rel=0.02)
