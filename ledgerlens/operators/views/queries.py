"""Query entry points that load a ledger from a directory and return a role view or report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.views import role_reports, roles
from ledgerlens.sources.tables import open_ledger


def view_source_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer statement view for all senders."""
    return roles.source_customer(open_ledger(spark, folder))


def view_teller(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfers with source and destination details, excluding laundering labels."""
    return roles.teller(open_ledger(spark, folder))


def view_auditor(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfers with bank details and legal status, excluding account IDs."""
    return roles.auditor(open_ledger(spark, folder))


def view_risk_analyst(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfers linked to a pattern, with the pattern's severity."""
    return roles.risk_analyst(open_ledger(spark, folder))


def view_compliance_officer(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfer volumes and laundering flags per account and currency."""
    return roles.compliance_officer(open_ledger(spark, folder))


def view_fiu_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Return each currency exchange with the median rate for its currency pair."""
    return roles.fiu_exchange(open_ledger(spark, folder))


def deposit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deposits into the customer accounts in `DEPOSIT_ACCOUNTS`."""
    statement = role_reports.build_customer_statement(
        open_ledger(spark, folder), role_reports.DEPOSIT_ACCOUNTS
    )
    return role_reports.deposit_history(statement)


def customer_recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 latest transfers sent from the customer accounts in `ACTIVITY_ACCOUNTS`."""
    ledger = open_ledger(spark, folder)
    statement = role_reports.build_customer_statement(
        ledger, role_reports.ACTIVITY_ACCOUNTS
    )
    return role_reports.recent_activity(statement)


def teller_fx_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 latest cross-currency transfers with a positive fee."""
    return role_reports.run_on_latest_partitions(
        open_ledger(spark, folder),
        lambda ledger: role_reports.fx_fees(roles.teller(ledger)),
        role_reports.STAFF_REPORT_ROW_LIMIT,
    )


def auditor_illicit_fx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 latest illicit cross-currency transfers."""
    return role_reports.run_on_latest_partitions(
        open_ledger(spark, folder),
        lambda ledger: role_reports.illicit_fx(
            role_reports.build_illicit_auditor_view(ledger)
        ),
        role_reports.STAFF_REPORT_ROW_LIMIT,
    )
