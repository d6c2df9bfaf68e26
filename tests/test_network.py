"""Tests that compare network analyses with brute-force reference implementations."""

from collections import Counter, defaultdict, deque
from datetime import timedelta
from itertools import groupby, product

import pytest
from ledgerlens.model import PATTERN_IDS
from ledgerlens.operators.duckdb_sql import EXCHANGES, MOVEMENTS
from ledgerlens.operators.network import attempts, queries, taint, tracing
from tests.support import (
    AWKWARD,
    EMPTY,
    LARGER,
    SPLIT,
    SUPPLIED,
    assert_rows_equal,
    parametrize_ledgers,
    collect_rows,
    make_transfer,
    write_tables,
)

EDGES_SQL = """
SELECT source_account, dest_account, coalesce(pattern_id BETWEEN 11 AND 18, false)
FROM transfers WHERE source_account <> dest_account
"""


def find_reachable(start, successors) -> set:
    visited, stack = {start}, [start]
    while stack:
        unvisited = successors[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def build_undirected_adjacency(edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


@parametrize_ledgers(queries.circular_flow_groups, SUPPLIED, AWKWARD, SPLIT, EMPTY)
def test_circular_flow_groups_are_strongly_connected_components(run):
    successors = defaultdict(set)
    columns = "date_trunc('week', txn_time)::DATE, source_account, dest_account"
    for week, source, dest in run.sql(f"SELECT {columns} FROM {MOVEMENTS}"):
        successors[week, source].add((week, dest))
    reachable = {node: find_reachable(node, successors) for node in list(successors)}
    components = {
        node: [n for n in visited if node in reachable.get(n, ())]
        for node, visited in reachable.items()
    }
    expected = [
        (*node, min(c)[1], len(c)) for node, c in components.items() if len(c) > 1
    ]
    assert_rows_equal(run.rows(), expected)


@parametrize_ledgers(queries.propagate_illicit_risk, SUPPLIED, AWKWARD, SPLIT, EMPTY)
def test_exposure_matches_twenty_personalized_pagerank_iterations(run):
    edges = run.sql(EDGES_SQL)
    out_degree = Counter(source for source, _, _ in edges)
    accounts = {account for row in edges for account in row[:2]}
    implicated = {account for row in edges if row[2] for account in row[:2]}
    seed_scores = {
        account: (account in implicated) / len(implicated) for account in accounts
    }
    scores = seed_scores
    for _ in range(20):
        restart_mass = sum(
            score * (0.15 if out_degree[account] else 1)
            for account, score in scores.items()
        )
        next_scores = {
            account: restart_mass * share for account, share in seed_scores.items()
        }
        for source, dest, _ in edges:
            next_scores[dest] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores
    assert_rows_equal(
        run.rows(), [(a, a in implicated, score) for a, score in scores.items()]
    )


def test_exposure_is_zero_without_implicated_accounts(spark, tmp_path):
    folder = write_tables(tmp_path, transfers=[make_transfer(1, 0, "A", "B")])
    result = collect_rows(queries.propagate_illicit_risk(spark, folder))
    assert_rows_equal(result, [("A", False, 0.0), ("B", False, 0.0)])


@parametrize_ledgers(queries.account_communities, SUPPLIED, AWKWARD, SPLIT, EMPTY)
def test_communities_are_connected_and_have_correct_statistics(run):
    edges = run.sql(EDGES_SQL)
    neighbours = build_undirected_adjacency(row[:2] for row in edges)
    implicated = {account for row in edges if row[2] for account in row[:2]}
    members = defaultdict(set)
    for account, community_id in run.rows("account_id", "community_id"):
        members[community_id].add(account)
    assert sorted(account for (account,) in run.rows("account_id")) == sorted(
        neighbours
    )
    assert all(
        group <= find_reachable(community_id, neighbours)
        for community_id, group in members.items()
    )
    for _, community_id, size, implicated_count in run.rows():
        group = members[community_id]
        assert (community_id, size, implicated_count) == (
            min(group),
            len(group),
            len(group & implicated),
        )


@parametrize_ledgers(queries.account_communities, SUPPLIED, LARGER)
def test_communities_have_high_modularity(run):
    community_by_account = dict(run.rows("account_id", "community_id"))
    edges = [
        (community_by_account[source], community_by_account[dest])
        for source, dest, _ in run.sql(EDGES_SQL)
    ]
    volumes = Counter(community_id for edge in edges for community_id in edge)
    internal_fraction = sum(a == b for a, b in edges) / len(edges)
    assert (
        internal_fraction
        - sum((volume / (2 * len(edges))) ** 2 for volume in volumes.values())
        > 0.4
    )


def test_graph_searches_have_no_depth_limit(ledger_of):
    size = 20
    chain = [
        make_transfer(n, 24 * n, str(n), str(n + 1), pattern_id=10 + (n == 0))
        for n in range(size)
    ]
    ledger = ledger_of(transfers=chain, bank_accounts=[(str(size), None, None)])
    traced = collect_rows(
        tracing.trace_illicit_funds(ledger.transfers), "transaction_id", "hops"
    )
    assert sorted(traced) == [(n, n) for n in range(1, size)]
    assert collect_rows(tracing.distance_to_illicit(ledger)) == [
        (str(size), size - 1, "1")
    ]


def reference_proportional_tracing(run) -> dict:
    """Return [received, tainted received, balance, tainted balance] for each (account, currency)."""
    usd_exchanges_sql = f"{EXCHANGES} WHERE currency_received = 'US Dollar' GROUP BY 1"
    rates = dict(
        run.sql(f"SELECT currency_sent, median(exchange_rate) FROM {usd_exchanges_sql}")
    )
    rates["US Dollar"] = 1
    balances = defaultdict(Counter)

    def get_balance_and_cents(account, amount, currency):
        if currency is None or amount is None or amount <= 0:
            return None, 0
        cents = max(round(float(amount) * rates.get(currency, 1) * 100), 1)
        return balances[account, "US Dollar" if currency in rates else currency], cents

    for *fields, is_illicit in run.sql(
        "SELECT source_account, amount_sent, currency_sent, dest_account, amount_received,"
        f" currency_received, pattern_id BETWEEN 11 AND 18 FROM {MOVEMENTS}"
        " ORDER BY txn_time, transaction_id"
    ):
        (payer, sent), (payee, received), share = (
            get_balance_and_cents(*fields[:3]),
            get_balance_and_cents(*fields[3:]),
            0,
        )
        if sent:
            share = payer["dirty"] / max(payer["balance"], sent)
            payer.subtract(dirty=share * sent, balance=min(sent, payer["balance"]))
        if received:
            tainted = received if is_illicit else share * received
            payee.update(
                received=received,
                received_dirty=tainted,
                balance=received,
                dirty=tainted,
            )
    metrics = ("received", "received_dirty", "balance", "dirty")
    return {
        key: [totals[metric] / 100 for metric in metrics]
        for key, totals in balances.items()
    }


@parametrize_ledgers(queries.tainted_balance_shares, LARGER, AWKWARD, SPLIT, EMPTY)
def test_taint_matches_sequential_replay_per_account_and_currency(run):
    expected = reference_proportional_tracing(run)
    assert {row[:2] for row in run.rows()} == set(expected)
    for row in run.rows():
        assert row[2:6] == pytest.approx(expected[row[:2]], rel=1e-7, abs=1e-4)
        assert 0 <= row[6] <= 1


def test_large_unrelated_illicit_transfer_does_not_mask_taint(ledger_of):
    transfers = [
        make_transfer(1, 0, "X", "A", pattern_id=15),
        make_transfer(2, 1, "A", "B"),
        make_transfer(3, 2, "B", "C"),
        make_transfer(4, 3, "P", "Q", "1000000", pattern_id=15),
    ]
    shares_df = taint.compute_tainted_balances(ledger_of(transfers=transfers).transfers)
    assert dict(collect_rows(shares_df, "account_id", "tainted_share"))[
        "C"
    ] == pytest.approx(1)


@parametrize_ledgers(queries.match_source_of_funds, LARGER, AWKWARD, SPLIT, EMPTY)
def test_source_of_funds_matches_fifo_allocation(run):
    queues, expected = defaultdict(deque), []
    for txn_id, txn_time, label, *fields in run.sql(
        "SELECT transaction_id, txn_time, pattern_id, source_account, currency_sent, amount_sent,"
        f" dest_account, currency_received, amount_received FROM {MOVEMENTS} ORDER BY 2, 1"
    ):
        (*payer, unallocated), (*payee, received) = fields[:3], fields[3:]
        queue = queues[tuple(payer)]
        while None not in fields[:3] and unallocated > 0:
            available, receipt_id, received_at, pattern = (
                queue.popleft() if queue else (unallocated, None, None, None)
            )
            minutes_held = received_at and (txn_time - received_at) // timedelta(
                minutes=1
            )
            expected.append(
                (
                    txn_id,
                    receipt_id,
                    *payer,
                    min(unallocated, available),
                    minutes_held,
                    pattern,
                )
            )
            if available > unallocated:
                queue.appendleft(
                    (available - unallocated, receipt_id, received_at, pattern)
                )
            unallocated -= available
        if None not in fields[3:] and received > 0:
            queues[tuple(payee)].append((received, txn_id, txn_time, label))
    assert_rows_equal(run.rows(), expected)


def test_taint_only_propagates_forward_in_time(ledger_of):
    transfers = [
        make_transfer(1, 0, "clean", "mixer", "400"),
        make_transfer(2, 1, "mixer", "early", "100"),
        make_transfer(3, 2, "crook", "mixer", "100", pattern_id=15),
        make_transfer(4, 3, "mixer", "late", "200"),
    ]
    shares_df = taint.compute_tainted_balances(ledger_of(transfers=transfers).transfers)
    expected = {"clean": 0, "crook": 0, "early": 0, "mixer": 0.25, "late": 0.25}
    assert dict(
        collect_rows(shares_df, "account_id", "tainted_share")
    ) == pytest.approx(expected)


@parametrize_ledgers(
    queries.group_transfers_into_attempts, SUPPLIED, AWKWARD, SPLIT, EMPTY
)
def test_attempts_group_transfers_by_shared_account_and_time_window(run):
    flagged = run.sql(
        "SELECT transaction_id, pattern_id, txn_time, source_account, dest_account FROM transfers"
        " WHERE coalesce(pattern_id BETWEEN 11 AND 18, true)"
    )
    rows_by_account = defaultdict(list)
    for row in flagged:
        for account in set(row[3:]) - {None} if row[2] else ():
            rows_by_account[account].append(row)
    active_days = {
        account: {row[2].date() for row in rows}
        for account, rows in rows_by_account.items()
    }
    hub_spans = {
        account: max(d) - min(d) + timedelta(1)
        for account, d in active_days.items()
        if len(d) > 7
    }
    candidate_pairs = [
        (abs(a[2] - b[2]), account, a, b)
        for account, rows in rows_by_account.items()
        for a, b in product(rows, repeat=2)
        if abs(a[2] - b[2]) <= timedelta(hours=48)
    ]
    labels = {row[0]: row[1] for row in flagged}
    label_candidates = [
        (gap, b[1], a[0])
        for gap, account, a, b in candidate_pairs
        if b[1] and not a[1] and account not in hub_spans
    ]
    labels.update(
        (txn_id, label) for _, label, txn_id in sorted(label_candidates, reverse=True)
    )
    transfer_counts = Counter(
        (account, labels[row[0]])
        for account in rows_by_account
        for row in rows_by_account[account]
    )
    neighbours = build_undirected_adjacency(
        (a[0], b[0])
        for gap, account, a, b in candidate_pairs
        if labels[a[0]] == labels[b[0]]
        if account not in hub_spans
        or 4 * gap * transfer_counts[account, labels[a[0]]] <= hub_spans[account]
    )
    components = {row[0]: find_reachable(row[0], neighbours) for row in flagged}
    expected = [
        (txn_id, min(group), len(group)) for txn_id, group in components.items()
    ]
    assert_rows_equal(
        run.rows("transaction_id", "attempt_id", "transfer_count"), expected
    )
    sorted_rows = sorted(
        run.rows("attempt_id", "txn_time", "transaction_id", "position")
    )
    for _, members in groupby(sorted_rows, key=lambda row: row[0]):
        assert all(row[3] == position for position, row in enumerate(members, start=1))


@parametrize_ledgers(queries.group_transfers_into_attempts, LARGER)
def test_inferred_patterns_mostly_match_stored_labels(run):
    is_correct = [
        pattern == label
        for pattern, label in run.rows("pattern_id", "label")
        if label and pattern
    ]
    assert sum(is_correct) / len(is_correct) > 0.85


def test_attempts_exclude_routine_hub_transfers_and_include_unclassified_leg(ledger_of):
    routine_transfers = [
        make_transfer(100 + n, 24 * n, "hub", f"payee {n}", pattern_id=None)
        for n in range(90)
    ]
    legs = zip(["ab", "bc", "cd", "da"], [18, None, 18, 18])
    cycle = [
        make_transfer(n, n, *edge, pattern_id=label)
        for n, (edge, label) in enumerate(legs)
    ]
    ledger = ledger_of(
        transfers=[
            *routine_transfers,
            *cycle,
            make_transfer(9, 0, "x", "y", pattern_id=12),
        ]
    )
    columns = "transaction_id", "attempt_id", "pattern_id"
    actual = collect_rows(attempts.rebuild_attempts(ledger), *columns)
    singletons = [(n, n, None) for n in (9, *range(100, 190))]
    assert (
        sorted(actual) == [(n, 0, PATTERN_IDS["CYCLE"]) for n in range(4)] + singletons
    )


def test_classifies_each_canonical_pattern(ledger_of):
    def make_layer(payers, payees):
        return list(product(payers, payees))

    edges_by_pattern = {
        "FAN-IN": make_layer("abc", "z"),
        "FAN-OUT": make_layer("a", "xyz"),
        "GATHER-SCATTER": make_layer("abc", "m") + make_layer("m", "xyz"),
        "SCATTER-GATHER": make_layer("a", "klm") + make_layer("klm", "z"),
        "RANDOM": ["ab", "bc", "cd"],
        "STACK": make_layer("ab", "kl") + make_layer("kl", "yz"),
        "BIPARTITE": make_layer("abc", "xyz"),
        "CYCLE": ["ab", "bc", "cd", "da"],
    }
    edges = [
        (f"{a} {name}", f"{b} {name}")
        for name, pairs in edges_by_pattern.items()
        for a, b in pairs
    ]
    ledger = ledger_of(
        transfers=[
            make_transfer(n, n, *edge, pattern_id=None) for n, edge in enumerate(edges)
        ],
        laundering_patterns=[
            (pattern_id, name) for name, pattern_id in PATTERN_IDS.items()
        ],
    )
    classified = collect_rows(
        attempts.rebuild_attempts(ledger), "source_account", "pattern_name"
    )
    assert len(classified) == len(edges) and all(
        account[2:] == name for account, name in classified
    )
