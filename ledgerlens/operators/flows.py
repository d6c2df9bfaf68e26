"""Transfer transformations shared by many analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from ledgerlens.functions.clock import reverse_order_key, to_micros
from ledgerlens.functions.labels import IllicitRule, is_illicit
from ledgerlens.functions.transfers import is_between_accounts

ACCOUNT_PAIR = ("source_account", "dest_account")


def get_movements(transfers: DataFrame) -> DataFrame:
    """Return timestamped transfers between different accounts, adding `tick` in microseconds."""
    timestamped = transfers.filter(col("txn_time").isNotNull() & is_between_accounts())
    return timestamped.withColumn("tick", to_micros("txn_time"))


def add_mirrored_rows(df: DataFrame) -> DataFrame:
    """Return each row unchanged, plus a copy with `mirrored` true and its sort key reversed.

    A forward search over the result covers both directions in a single query plan.
    """
    order_columns = ("tick", "transaction_id")
    duplicated = df.withColumn("mirrored", explode(array(lit(False), lit(True))))
    return duplicated.withColumns(
        {
            name: when(col("mirrored"), reversed_value).otherwise(col(name))
            for name, reversed_value in zip(
                order_columns, reverse_order_key(*map(col, order_columns))
            )
        }
    )


def explode_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a sent and a received leg, dropping legs with a null account.

    Adds `is_sent`, `account_id` and `counterparty`, plus the leg's `bank`, `amount` and
    `currency` when the input has the corresponding columns.
    """

    def select_by_direction(sent_column: str, received_column: str) -> Column:
        return when(col("is_sent"), col(sent_column)).otherwise(col(received_column))

    column_mapping = {
        "account_id": ("source_account", "dest_account"),
        "counterparty": ("dest_account", "source_account"),
        "bank": ("source_bank", "dest_bank"),
        "amount": ("amount_sent", "amount_received"),
        "currency": ("currency_sent", "currency_received"),
    }
    input_columns = set(transfers.columns)
    return (
        transfers.withColumn("is_sent", explode(array(lit(True), lit(False))))
        .withColumns(
            {
                name: select_by_direction(*pair)
                for name, pair in column_mapping.items()
                if input_columns >= set(pair)
            }
        )
        .filter(col("account_id").isNotNull())
    )


def explode_distinct_legs(transfers: DataFrame) -> DataFrame:
    """Explode transfers like `explode_legs`, keeping only the sent leg of a self-transfer."""
    is_duplicate_leg = ~col("is_sent") & col("account_id").eqNullSafe(
        col("counterparty")
    )
    return explode_legs(transfers).filter(~is_duplicate_leg)


def get_account_activity(transfers: DataFrame) -> DataFrame:
    """Return the timestamped rows of `explode_distinct_legs`, adding `tick` in microseconds."""
    timestamped = transfers.filter(col("txn_time").isNotNull())
    return explode_distinct_legs(timestamped.withColumn("tick", to_micros("txn_time")))


def get_implicated_accounts(
    transfers: DataFrame, illicit_rule: IllicitRule | str = IllicitRule.KNOWN
) -> DataFrame:
    """Return the distinct `account_id` values that sent or received an illicit transfer."""
    return (
        explode_legs(transfers.filter(is_illicit(illicit_rule)))
        .select("account_id")
        .distinct()
    )
