"""Tests with non-default settings on a ten-transfer ledger whose results can be verified by hand."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerlens import open_ledger
from ledgerlens.model import PATTERN_IDS
from ledgerlens.operators.detectors import long_cycles
from ledgerlens.operators.quality import checks
from ledgerlens.operators.reports import standard
from ledgerlens.operators.views import catalog, role_reports, roles
from tests.support import collect_rows, make_transfer, write_tables

BANK_BY_ACCOUNT = {"A": "001", "B": "002", "C": "010", "D": "1", "E": "001"}
MINUTE = 1 / 60


def received_in_euros(amount: str) -> dict:
    return {"amount_received": Decimal(amount), "currency_received": "Euro"}


TRANSFERS = [
    make_transfer(1, -MINUTE, "A", "A", "100", form_of_payment="Reinvestment"),
    make_transfer(2, 0, "A", "B", "9000", pattern_id=18),
    make_transfer(3, 1, "B", "C", "8500", pattern_id=18),
    make_transfer(
        4,
        2,
        "C",
        "A",
        "8000",
        pattern_id=18,
        form_of_payment="Wire",
        **received_in_euros("7200")
    ),
    make_transfer(5, 58, "D", "A", "4000.50", pattern_id=12),
    make_transfer(6, 58, "D", "B", "4000.50", pattern_id=12),
    make_transfer(7, 59, "D", "C", "4000.50", pattern_id=12, form_of_payment="Cash"),
    make_transfer(
        8,
        84,
        "E",
        "B",
        "100",
        pattern_id=None,
        form_of_payment="Wire",
        **received_in_euros("90")
    ),
    make_transfer(
        9,
        144 - MINUTE,
        "E",
        "B",
        "100",
        form_of_payment="Wire",
        **received_in_euros("180")
    ),
    make_transfer(
        10,
        144,
        "E",
        "A",
        "50.25",
        pattern_id=19,
        currency_sent="Euro",
        **received_in_euros("50.25")
    ),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    account_types = ["Individual", "Corporate", "Government", "Individual", "Corporate"]
    data_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        transfers=[
            {
                **t,
                "source_bank": BANK_BY_ACCOUNT[t["source_account"]],
                "dest_bank": BANK_BY_ACCOUNT[t["dest_account"]],
            }
            for t in TRANSFERS
        ],
        banks=[
            ("001", "Chase", "USA"),
            ("002", "Barclays", "UK"),
            ("010", "Chase", None),
            ("1", "Mizuho", "Japan"),
        ],
        bank_accounts=zip(BANK_BY_ACCOUNT, account_types, BANK_BY_ACCOUNT.values()),
        laundering_patterns=[
            (pattern_id, name) for name, pattern_id in PATTERN_IDS.items()
        ],
        transfer_patterns=[(2, 18), (2, 15), (5, 12)],
    )
    return open_ledger(spark.newSession(), data_dir)


def ids(df) -> list[int]:
    return [transaction_id for (transaction_id,) in collect_rows(df, "transaction_id")]


def test_banks_with_same_name_are_aggregated_separately(ledger):
    assert collect_rows(standard.top_illicit_banks(ledger, limit=3)) == [
        ("001", "Chase", 5, 9),
        ("002", "Barclays", 3, 5),
        ("010", "Chase", 3, 3),
    ]


@pytest.mark.parametrize(
    ("rule", "dollars", "euros"),
    [("labelled", 14, 4), ("not_normal", 11, 3), ("known", 11, 1)],
)
def test_currency_usage_depends_on_illicit_rule(ledger, rule, dollars, euros):
    usage_df = standard.illicit_currency_usage(ledger, illicit=rule)
    assert collect_rows(usage_df) == [("US Dollar", dollars), ("Euro", euros)]


def test_implicated_accounts_by_type_and_country(ledger):
    by_type_df = standard.account_type_implication(
        ledger, types=["Corporate", "Government"]
    )
    assert collect_rows(by_type_df) == [
        ("Government", 1, 1, 100.0),
        ("Corporate", 2, 1, 50.0),
    ]
    top_countries_df = standard.top_launderer_countries(
        ledger, limit=2, illicit="labelled", alphabetical=True
    )
    assert collect_rows(top_countries_df) == [("Japan", 1), ("USA", 2)]


def test_currency_volume_date_range_is_inclusive(ledger):
    assert collect_rows(standard.currency_volume(ledger)) == [
        ("US Dollar", Decimal("37701.50"))
    ]
    last_day_df = standard.currency_volume(ledger, date(2022, 9, 9), date(2022, 9, 9))
    assert collect_rows(last_day_df) == [("Euro", Decimal("50.25"))]


def test_role_reports(ledger):
    statement_df = roles.source_customer(ledger)
    assert ids(role_reports.deposit_history(statement_df, ["A"])) == [1]
    assert ids(role_reports.recent_activity(statement_df, ["A", "D"], limit=4)) == [
        7,
        6,
        5,
        2,
    ]
    assert ids(role_reports.fx_fees(roles.teller(ledger))) == [8, 4]
    assert ids(role_reports.illicit_fx(roles.auditor(ledger))) == [4]


def test_severity_is_configurable(ledger):
    view_df = roles.risk_analyst(ledger, severity={15: 9})
    assert sorted(collect_rows(view_df, "pattern_id", "severity")) == [
        (12, 1),
        (15, 9),
        (18, 1),
    ]


def test_catalog_registers_tables_and_views_under_expected_sql_names(ledger):
    catalog.publish(ledger)
    sql = ledger.transfers.sparkSession.sql
    sent_counts_df = sql("""
        SELECT b.name, a.type, count(*) AS sent FROM FINANCIAL_TRANSACTION t
        JOIN BANK_ACCOUNT a ON a.account_id = t.source_account JOIN BANK b USING (bank_id)
        WHERE DATE(timestamp) = '2022-09-05' GROUP BY b.name, a.type
    """)
    assert collect_rows(sent_counts_df) == [("Mizuho", "Individual", 3)]
    assert ids(sql("SELECT * FROM TELLER WHERE fees < 0 ORDER BY timestamp DESC")) == [
        9
    ]
    assert not {"pattern_id", "pattern_name", "legal_status"} & set(
        sql("TABLE TELLER").columns
    )
    assert not [name for name in sql("TABLE AUDITOR").columns if "account" in name]


def test_unknown_pattern_id_is_only_key_violation(ledger):
    violations_df = checks.count_key_violations(ledger).filter("violations > 0")
    assert collect_rows(violations_df) == [
        ("transfers.pattern_id", "foreign_key", 10, 1)
    ]


def test_duplicate_keys_are_reported_without_affecting_other_checks(ledger):
    violations_df = checks.count_key_violations(
        ledger.replace(banks=ledger.banks.union(ledger.banks))
    )
    results = {row[0]: row[2:] for row in collect_rows(violations_df)}
    assert results["banks"] == (8, 4) and results["transfers.source_bank"] == (10, 0)
