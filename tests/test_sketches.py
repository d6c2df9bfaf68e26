"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

from ledgerlens.operators.duckdb_sql import EXCHANGES, TRANSFER_LEGS
from ledgerlens.operators.sketches import estimates, queries
from tests.support import (
    AWKWARD,
    EMPTY,
    LARGER,
    SPLIT,
    parametrize_ledgers,
    collect_rows,
    make_transfer,
)


def is_near_quantile(
    value, sorted_values: list, quantile: float, rank_error: float
) -> bool:
    size = len(sorted_values)
    return (
        value in sorted_values
        and bisect_left(sorted_values, value) <= (quantile + rank_error) * size + 1
        and bisect_right(sorted_values, value) >= (quantile - rank_error) * size - 1
    )


@parametrize_ledgers(queries.approx_launderer_counts, LARGER, AWKWARD, SPLIT, EMPTY)
def test_distinct_account_counts_are_within_three_percent(run):
    exact_rows = run.sql(f"""
        SELECT country, period, count(DISTINCT account_id),
               count(DISTINCT account_id) FILTER (pattern_id BETWEEN 11 AND 18)
        FROM (SELECT *, unnest([txn_time::DATE::VARCHAR, strftime(txn_time, '%Y-%m'), 'all']) period
              FROM {TRANSFER_LEGS} WHERE txn_time IS NOT NULL)
        JOIN bank_accounts USING (account_id) JOIN banks USING (bank_id)
        WHERE country IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
    """)
    approx_rows = sorted(run.rows())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert all(
            abs(approx - exact) <= 0.03 * exact
            for approx, exact in zip(approx_row[2:], exact_row[2:])
        )


@parametrize_ledgers(queries.approx_fx_rate_bands, LARGER, AWKWARD, EMPTY)
def test_fx_rate_bands_are_within_rank_error(run):
    rates_by_pair = run.sql(
        f"SELECT currency_sent, currency_received, list_sort(list(exchange_rate)) FROM {EXCHANGES}"
        " GROUP BY 1, 2 ORDER BY 1, 2"
    )
    bands = sorted(run.rows())
    assert [row[:3] for row in bands] == [
        (*pair, len(rates)) for *pair, rates in rates_by_pair
    ]
    for band, (_, _, rates) in zip(bands, rates_by_pair):
        for estimate, quantile in zip(band[3:], (0.05, 0.5, 0.95)):
            assert is_near_quantile(estimate, rates, quantile, 0.001)


@parametrize_ledgers(queries.approx_large_transfers, LARGER, EMPTY)
def test_large_transfers_are_exactly_those_at_or_above_cutoff(run):
    groups = run.sql("""
        SELECT currency_sent, form_of_payment, list_sort(list(amount_sent)) FROM transfers
        WHERE amount_sent > 0 AND currency_sent || form_of_payment IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) >= 100
    """)
    flagged_rows = run.rows("currency_sent", "form_of_payment", "amount_sent", "cutoff")
    assert {row[:2] for row in flagged_rows} == {group[:2] for group in groups}
    for currency, form_of_payment, amounts in groups:
        group_rows = [
            row for row in flagged_rows if row[:2] == (currency, form_of_payment)
        ]
        (cutoff,) = {row[3] for row in group_rows}
        assert is_near_quantile(cutoff, amounts, 0.99, 0.001)
        assert sorted(row[2] for row in group_rows) == [
            amount for amount in amounts if amount >= cutoff
        ]


def test_cutoff_distinguishes_amounts_beyond_double_precision(ledger_of):
    amounts = [
        Decimal("999999999999999999.99") - Decimal(cents) / 100 for cents in range(300)
    ]
    ledger = ledger_of(
        transfers=[
            make_transfer(n, 0, "A", "B", amount) for n, amount in enumerate(amounts)
        ]
    )
    ((cutoff,),) = set(
        collect_rows(estimates.find_large_transfers(ledger.transfers), "cutoff")
    )
    assert is_near_quantile(cutoff, sorted(amounts), 0.99, 0.001)


@parametrize_ledgers(queries.approx_busiest_accounts, LARGER, AWKWARD, EMPTY)
def test_busiest_accounts_include_all_heavy_hitters_and_no_low_activity_accounts(run):
    estimated_counts = {row[:2]: row[2] for row in run.rows()}
    for direction, account, count, total in run.sql(f"""
        SELECT if(is_sent, 'out', 'in'), account_id, count(*),
               sum(count(*)) OVER (PARTITION BY is_sent)
        FROM {TRANSFER_LEGS} GROUP BY is_sent, account_id
    """):
        estimate = estimated_counts.pop((direction, account), None)
        if estimate is None:
            assert count < 0.001 * total
        else:
            assert count >= 0.0005 * total and abs(estimate - count) <= 0.00025 * total
    assert not estimated_counts


def test_heavy_hitters_are_found_when_accounts_exceed_sketch_capacity(ledger_of):
    rows = [
        make_transfer(n, 0, "hub" if n % 10 == 0 else f"s{n}", f"d{n}")
        for n in range(5000)
    ]
    heavy_hitters = collect_rows(
        estimates.find_heavy_hitter_accounts(
            ledger_of(transfers=rows).transfers, share=0.1
        )
    )
    ((direction, account, estimate),) = heavy_hitters
    assert (direction, account) == ("out", "hub") and abs(estimate - 500) <= 125
