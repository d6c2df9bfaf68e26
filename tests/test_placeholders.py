"""Tests for columns with random or otherwise nondeterministic values."""

from collections import Counter
from ledgerlens.operators.views.duckdb_sql import AUDITOR
from ledgerlens.streaming import queries as streaming
from tests.support import AWKWARD, parametrize_ledgers


def assert_uniform(rows, choices):
    counts = Counter(value for (value,) in rows)
    expected = len(rows) / len(choices)
    assert set(counts) == set(choices)
    assert all(abs(count - expected) < 4 * expected**0.5 for count in counts.values())


@parametrize_ledgers(streaming.stream_load_transfers, AWKWARD)
def test_streamed_transfers_get_consecutive_ids(run):
    assert sorted(run.rows("transaction_id")) == [
        (n + 1,) for n in range(run.table.num_rows)
    ]


@parametrize_ledgers(streaming.stream_auditor_alerts, AWKWARD)
def test_auditor_alert_keeps_id_of_one_of_its_duplicates(run):
    candidate_rows = run.sql(
        f"SELECT * EXCLUDE (legal_status, currency_switch) FROM ({AUDITOR})"
    )
    assert set(run.rows()) <= set(candidate_rows)
