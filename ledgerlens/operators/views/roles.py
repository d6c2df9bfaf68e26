"""Six role-based views of the ledger, each exposing only the data its role needs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from ledgerlens.functions.labels import is_illicit
from ledgerlens.functions.transfers import (
    cross_currency_flag,
    fees,
    legal_status,
    total,
    transaction_status,
    type_of_transaction,
)
from ledgerlens.model import PATTERN_IDS, Ledger
from ledgerlens.operators.exchange import compare_with_usual, usual_rates
from ledgerlens.operators.flows import explode_legs
from ledgerlens.plans.skew import skew_aware_join, skew_aware_join_all

# Patterns that both split and merge funds are the hardest to trace. Unlisted patterns default to 1.
DEFAULT_SEVERITY = {
    PATTERN_IDS["FAN-IN"]: 2,
    PATTERN_IDS["FAN-OUT"]: 2,
    PATTERN_IDS["GATHER-SCATTER"]: 3,
    PATTERN_IDS["SCATTER-GATHER"]: 3,
    PATTERN_IDS["STACK"]: 2,
    PATTERN_IDS["BIPARTITE"]: 2,
    PATTERN_IDS["CYCLE"]: 3,
}

_MONEY_COLUMNS = (
    "amount_sent",
    "currency_sent",
    "amount_received",
    "currency_received",
)


def with_banks(transfers: DataFrame, banks: DataFrame, *sides: str) -> DataFrame:
    """Add `<side>_bank_name` and `<side>_bank_country` for each given side (`source` or `dest`)."""
    banks_df = banks.select("bank_id", "bank_name", "country")
    join_keys = [f"{side}_bank" for side in sides]
    lookups = [
        (banks_df.toDF(key, f"{key}_name", f"{key}_country"), [key])
        for key in join_keys
    ]
    return skew_aware_join_all(transfers, lookups, "left")


def with_sender_type(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the sender's `account_type`."""
    account_types_df = accounts.select(
        col("account_id").alias("source_account"), "account_type"
    )
    return skew_aware_join(transfers, account_types_df, ["source_account"], "left")


def source_customer(ledger: Ledger) -> DataFrame:
    """Return the sender's statement view, with one row per transfer."""
    enriched_df = with_banks(ledger.transfers, ledger.banks, "source")
    return with_sender_type(enriched_df, ledger.bank_accounts).select(
        "transaction_id",
        "txn_time",
        col("source_account").alias("your_account"),
        col("account_type").alias("your_account_type"),
        col("source_bank_name").alias("your_bank"),
        type_of_transaction().alias("type_of_transaction"),
        "amount_sent",
        "currency_sent",
        "form_of_payment",
        col("dest_account").alias("sent_to"),
        transaction_status().alias("transaction_status"),
    )


def teller(ledger: Ledger) -> DataFrame:
    """Return transfers with source and destination details, fees and a cross-currency flag.

    Laundering labels are excluded.
    """
    return with_banks(ledger.transfers, ledger.banks, "source", "dest").select(
        "transaction_id",
        "txn_time",
        *_MONEY_COLUMNS,
        *(
            f"{side}_{suffix}"
            for side in ("source", "dest")
            for suffix in ("account", "bank_name", "bank_country")
        ),
        type_of_transaction().alias("type_of_transaction"),
        fees().alias("fees"),
        cross_currency_flag().alias("currency_switch"),
    )


def auditor(ledger: Ledger) -> DataFrame:
    """Return transfers with bank details, pattern and legal status, excluding account IDs."""
    enriched_df = with_banks(ledger.transfers, ledger.banks, "source", "dest")
    return skew_aware_join(
        enriched_df, ledger.laundering_patterns, ["pattern_id"], "left"
    ).select(
        "transaction_id",
        "txn_time",
        *_MONEY_COLUMNS,
        *(
            f"{side}_bank_{suffix}"
            for side in ("source", "dest")
            for suffix in ("name", "country")
        ),
        "pattern_name",
        legal_status().alias("legal_status"),
        cross_currency_flag().alias("currency_switch"),
    )


def risk_analyst(
    ledger: Ledger, severity: Mapping[int, int] = DEFAULT_SEVERITY
) -> DataFrame:
    """Return one row per distinct transfer-pattern link, with the pattern's severity.

    Links to unknown transfers or patterns are dropped.
    """
    severity_cases = [
        when(col("pattern_id") == pattern_id, level)
        for pattern_id, level in severity.items()
    ]
    links_df = ledger.transfer_patterns.distinct()
    joined_df = links_df.join(ledger.transfers.drop("pattern_id"), "transaction_id")
    return skew_aware_join(
        joined_df, ledger.laundering_patterns, ["pattern_id"]
    ).select(
        "transaction_id",
        "pattern_id",
        "pattern_name",
        coalesce(*severity_cases, lit(1)).alias("severity"),
        "txn_time",
        "source_account",
        "dest_account",
        "amount_sent",
        "currency_sent",
    )


def compliance_officer(ledger: Ledger) -> DataFrame:
    """Aggregate transfer volumes and laundering flags per account and currency.

    Grouping by currency avoids summing amounts in different currencies. `ledger.transfers` may be
    a streaming DataFrame.
    """
    is_sent = col("is_sent")
    amount = col("amount")
    return (
        explode_legs(ledger.transfers)
        .groupBy("account_id", "currency")
        .agg(
            count_if(is_sent).alias("sent_count"),
            total(when(is_sent, amount)).alias("sent_total"),
            count_if(~is_sent).alias("received_count"),
            total(when(~is_sent, amount)).alias("received_total"),
            count_if(is_illicit()).alias("illicit_count"),
        )
        .withColumn("is_flagged", col("illicit_count") > 0)
    )


def fiu_exchange(ledger: Ledger) -> DataFrame:
    """Return the financial intelligence unit view: each exchange with its pair's median rate."""
    return compare_with_usual(ledger.transfers, usual_rates(ledger.transfers)).select(
        "transaction_id",
        "txn_time",
        "source_account",
        "dest_account",
        *_MONEY_COLUMNS,
        "exchange_rate",
        "median_rate",
        "pair_count",
        "deviation",
    )


VIEWS: dict[str, Callable[[Ledger], DataFrame]] = {
    "SOURCE_CUSTOMER": source_customer,
    "TELLER": teller,
    "AUDITOR": auditor,
    "RiskAnalystView": risk_analyst,
    "ComplianceOfficerView": compliance_officer,
    "FIUCurrencyExchangeView": fiu_exchange,
}
