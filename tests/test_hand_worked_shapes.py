"""Tests on small laundering schemes with hand-calculated expected results."""

from datetime import date, timedelta
from itertools import product
from ledgerlens.operators.detectors import layering, long_cycles
from ledgerlens.operators.quality.checks import find_foreign_bank_usage
from tests.support import START, collect_rows, make_transfer


def time_at(hours: float):
    return START + timedelta(hours=hours)


def make_hourly_transfers(*pairs) -> list[dict]:
    return [make_transfer(hour, hour, *pair) for hour, pair in enumerate(pairs)]


def test_scatter_gather_excludes_intermediary_outside_time_window(ledger_of):
    scheme = make_hourly_transfers(*product("a", "jklmn"), *product("klmn", "z"))
    transfers_df = ledger_of(
        transfers=[*scheme, make_transfer(99, 72.5, "j", "z")]
    ).transfers
    assert collect_rows(layering.find_scatter_gather(transfers_df)) == [
        ("a", "z", 4, time_at(1))
    ]


def test_two_fully_connected_layers_form_stack_and_second_is_bipartite(ledger_of):
    scheme = make_hourly_transfers(
        *product("ab", "kl"), *product("kl", "xyz"), "mx", "my"
    )
    transfers_df = ledger_of(transfers=scheme).transfers
    assert collect_rows(layering.find_bipartite_pairs(transfers_df)) == [
        (START.date(), "k", "l", 3)
    ]
    assert collect_rows(layering.find_stack_pairs(transfers_df)) == [
        (date(2022, 8, 29), "k", "l", 2, 3)
    ]


def test_cycle_is_reported_only_for_its_first_transfer(ledger_of):
    transfers_df = ledger_of(
        transfers=make_hourly_transfers("ab", "bc", "cd", "de", "ea")
    ).transfers
    assert collect_rows(long_cycles.find_long_cycles(transfers_df)) == [
        (0, "a", 5, time_at(4))
    ]


def test_foreign_bank_usage_excludes_home_bank(ledger_of):
    ledger = ledger_of(
        transfers=[
            make_transfer(1, 0, "a", "b"),
            make_transfer(2, 5, "b", "a", pattern_id=11),
        ],
        bank_accounts=[("a", None, "1"), ("b", None, "001")],
    )
    assert collect_rows(find_foreign_bank_usage(ledger)) == [
        ("a", "1", "001", 2, 1, time_at(0), time_at(5))
    ]
