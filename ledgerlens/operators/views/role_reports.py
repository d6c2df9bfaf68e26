"""Reports built on role views, so each exposes only the data its role is allowed to access."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from ledgerlens.functions.labels import is_illicit
from ledgerlens.model import Ledger
from ledgerlens.operators.search import filter_last_days
from ledgerlens.operators.views.roles import auditor, source_customer
from ledgerlens.plans.scratch import ScratchTable

# Default account IDs for the two standard customer reports.
DEPOSIT_ACCOUNTS = ("8000EBD30", "8016BBF90", "800128AC0")
ACTIVITY_ACCOUNTS = ("8000EBD30", "80012FE00")

ACTIVITY_ROW_LIMIT = 10
ACTIVITY_COLUMNS = (
    *(
        "transaction_id",
        "txn_time",
        "type_of_transaction",
        "amount_sent",
        "currency_sent",
    ),
    *(
        "sent_to",
        "form_of_payment",
        "your_account_type",
        "your_bank",
        "transaction_status",
    ),
)
STAFF_REPORT_ROW_LIMIT = 50

_LOOK_BACK_DAYS = 7


def newest_first() -> list[Column]:
    """Return the sort order for all role reports: newest first, with null timestamps last."""
    return [desc_nulls_last("txn_time"), desc("transaction_id")]


def build_customer_statement(ledger: Ledger, accounts: Sequence[str]) -> DataFrame:
    """Build the customer view for `accounts`, filtering first to skip other accounts' transfers."""
    return source_customer(
        ledger.replace(
            transfers=ledger.transfers.filter(col("source_account").isin(*accounts)),
            bank_accounts=ledger.bank_accounts.filter(
                col("account_id").isin(*accounts)
            ),
        )
    )


def build_illicit_auditor_view(ledger: Ledger) -> DataFrame:
    """Build the auditor view for illicit transfers only.

    A filter on the label can be pushed down to Parquet; one on the derived `legal_status` cannot.
    """
    return auditor(ledger.replace(transfers=ledger.transfers.filter(is_illicit())))


def run_on_latest_partitions(
    ledger: Ledger, report_fn: Callable[[Ledger], DataFrame], size: int
) -> DataFrame:
    """Run a report of the `size` newest rows, trying the latest date partitions first.

    If those partitions yield `size` rows, no earlier transfer can qualify. Otherwise, or if the
    ledger is not partitioned by date, the report runs on the full ledger. The lookback counts only
    dates that have transfers, so a future-dated outlier uses up just one of its days.
    """
    if "txn_date" in ledger.transfers.columns:
        recent_df = filter_last_days(ledger.transfers, _LOOK_BACK_DAYS)
        recent_report = ScratchTable(report_fn(ledger.replace(transfers=recent_df)))
        if recent_report.count == size:
            return recent_report.rows.orderBy(newest_first())
    return report_fn(ledger)


def deposit_history(
    statement: DataFrame, accounts: Sequence[str] = DEPOSIT_ACCOUNTS
) -> DataFrame:
    """Return all deposits into the given accounts, newest first."""
    customer_df = statement.filter(col("your_account").isin(*accounts))
    return customer_df.filter(col("type_of_transaction") == "Deposit").orderBy(
        newest_first()
    )


def recent_activity(
    statement: DataFrame,
    accounts: Sequence[str] = ACTIVITY_ACCOUNTS,
    limit: int = ACTIVITY_ROW_LIMIT,
) -> DataFrame:
    """Return the latest sent transfers, up to `limit` in total across the given accounts."""
    customer_df = statement.filter(col("your_account").isin(*accounts))
    return customer_df.orderBy(newest_first()).limit(limit).select(*ACTIVITY_COLUMNS)


def fx_fees(teller_view: DataFrame, limit: int = STAFF_REPORT_ROW_LIMIT) -> DataFrame:
    """Return the latest cross-currency transfers where `amount_sent` exceeds `amount_received`."""
    fx_fees_df = teller_view.filter((col("currency_switch") == 1) & (col("fees") > 0))
    return fx_fees_df.orderBy(newest_first()).limit(limit)


def filter_illicit_currency_switches(auditor_view: DataFrame) -> DataFrame:
    """Return all illicit cross-currency transfers."""
    is_illicit_fx = (col("currency_switch") == 1) & (col("legal_status") == "ILLICIT")
    return auditor_view.filter(is_illicit_fx).drop("currency_switch")


def illicit_fx(
    auditor_view: DataFrame, limit: int = STAFF_REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the latest illicit cross-currency transfers."""
    return (
        filter_illicit_currency_switches(auditor_view)
        .orderBy(newest_first())
        .limit(limit)
    )
