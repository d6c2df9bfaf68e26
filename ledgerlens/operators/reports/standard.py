"""The standard laundering reports.

Each report aggregates transfers before any join, so a hot bank, account or currency key shuffles
only one row per task. The default illicit rule follows each report's convention and so varies
between reports; pass `illicit="known"` to count only the eight laundering patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
)

from ledgerlens.functions.labels import IllicitRule, is_illicit
from ledgerlens.functions.transfers import total
from ledgerlens.model import Ledger
from ledgerlens.operators.flows import get_implicated_accounts
from ledgerlens.operators.search import filter_between_days

# Default date range (inclusive) of the currency volume report.
VOLUME_FIRST_DAY = date(2022, 9, 3)
VOLUME_LAST_DAY = date(2022, 9, 8)


def _value_counts(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Count each non-null value of a column, most frequent first."""
    counts = df.dropna(subset=column).groupBy(column).agg(count("*").alias(count_name))
    return counts.orderBy(desc(count_name), column)


def top_illicit_banks(
    ledger: Ledger, limit: int = 5, illicit: IllicitRule | str = IllicitRule.NOT_NORMAL
) -> DataFrame:
    """Rank known banks by illicit transfers sent or received; intra-bank transfers count twice."""
    bank_counts = (
        ledger.transfers.withColumn(
            "bank_id", explode(array("source_bank", "dest_bank"))
        )
        .groupBy("bank_id")
        .agg(
            count_if(is_illicit(illicit)).alias("illicit_transactions"),
            count("*").alias("total_transactions"),
        )
    )
    counts_with_names = ledger.banks.select("bank_id", "bank_name").join(
        bank_counts, "bank_id"
    )
    return counts_with_names.orderBy(desc("illicit_transactions"), "bank_id").limit(
        limit
    )


def account_type_implication(
    ledger: Ledger,
    types: Sequence[str] = ("Individual", "Corporate"),
    illicit: IllicitRule | str = IllicitRule.KNOWN,
) -> DataFrame:
    """Return the percentage of accounts of each type that sent or received an illicit transfer."""
    implicated = get_implicated_accounts(ledger.transfers, illicit).withColumn(
        "hit", lit(True)
    )
    implicated_percent = col("implicated_accounts") * 100.0 / col("total_accounts")
    return (
        ledger.bank_accounts.filter(col("account_type").isin(*types))
        .join(implicated, "account_id", "left")
        .groupBy("account_type")
        .agg(
            count("*").alias("total_accounts"),
            count("hit").alias("implicated_accounts"),
        )
        .withColumn("implication_rate_percent", implicated_percent)
        .orderBy(desc("implication_rate_percent"), "account_type")
    )


def top_launderer_countries(
    ledger: Ledger,
    limit: int = 5,
    illicit: IllicitRule | str = IllicitRule.KNOWN,
    alphabetical: bool = False,
) -> DataFrame:
    """Return the countries with the most implicated accounts, based on each account's home bank."""
    implicated = get_implicated_accounts(ledger.transfers, illicit)
    top_countries = (
        ledger.bank_accounts.join(implicated, "account_id", "left_semi")
        .groupBy("bank_id")
        .count()
        .join(ledger.banks.dropna(subset="country"), "bank_id")
        .groupBy("country")
        .agg(F.sum("count").alias("unique_launderer_accounts"))
        .orderBy(desc("unique_launderer_accounts"), "country")
        .limit(limit)
    )
    return top_countries.orderBy("country") if alphabetical else top_countries


def peak_laundering_times(
    ledger: Ledger, limit: int = 20, illicit: IllicitRule | str = IllicitRule.LABELLED
) -> DataFrame:
    """Return the exact timestamps with the most illicit transfers."""
    illicit_transfers = ledger.transfers.filter(is_illicit(illicit))
    return _value_counts(
        illicit_transfers, "txn_time", "laundering_instance_counter"
    ).limit(limit)


def pattern_frequency(ledger: Ledger) -> DataFrame:
    """Count transfers per pattern name, returning the count in the `rate` column."""
    return (
        ledger.transfers.groupBy("pattern_id")
        .count()
        .join(ledger.laundering_patterns, "pattern_id")
        .groupBy("pattern_name")
        .agg(F.sum("count").alias("rate"))
        .orderBy(desc("rate"), asc_nulls_last("pattern_name"))
    )


def top_payment_forms(
    ledger: Ledger, limit: int = 5, illicit: IllicitRule | str = IllicitRule.LABELLED
) -> DataFrame:
    """Return the most frequent forms of payment among illicit transfers."""
    illicit_transfers = ledger.transfers.filter(is_illicit(illicit))
    return _value_counts(illicit_transfers, "form_of_payment", "rate").limit(limit)


def currency_volume(
    ledger: Ledger, start: date = VOLUME_FIRST_DAY, end: date = VOLUME_LAST_DAY
) -> DataFrame:
    """Return the exact total sent per currency from `start` to `end`, inclusive."""
    return (
        filter_between_days(ledger.transfers, start, end)
        .dropna(subset=["amount_sent", "currency_sent"])
        .groupBy("currency_sent")
        .agg(total("amount_sent").alias("total_currency_value"))
        .orderBy("currency_sent")
    )


def illicit_currency_usage(
    ledger: Ledger, illicit: IllicitRule | str = IllicitRule.LABELLED
) -> DataFrame:
    """Count currency occurrences in illicit transfers; sent and received count separately."""
    currency = explode(array("currency_sent", "currency_received")).alias("currency")
    illicit_currencies = ledger.transfers.filter(is_illicit(illicit)).select(currency)
    return _value_counts(illicit_currencies, "currency", "rate")


def account_pair_activity(
    ledger: Ledger, limit: int = 20, illicit: IllicitRule | str = IllicitRule.KNOWN
) -> DataFrame:
    """Return the sender-recipient pairs with the most illicit transfers, with total counts."""
    pair_keys = ["source_account", "dest_account"]
    return (
        ledger.transfers.dropna(subset=pair_keys)
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("transaction_count"),
            count_if(is_illicit(illicit)).alias("illicit_transaction_count"),
        )
        .orderBy(desc("illicit_transaction_count"), *pair_keys)
        .limit(limit)
    )
