"""Transfer volume breakdowns by illicit rule, country, bank and account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    hour,
    lit,
    lpad,
    when,
)

from ledgerlens.functions.labels import IllicitRule, is_illicit
from ledgerlens.functions.transfers import total
from ledgerlens.model import TOTAL_TYPE, Ledger
from ledgerlens.operators.exchange import conversion_rates
from ledgerlens.operators.flows import explode_legs
from ledgerlens.operators.views.roles import with_banks
from ledgerlens.plans.frames import explode_structs, make_struct
from ledgerlens.plans.skew import apply_per_group

UNKNOWN_COUNTRY = "(unknown)"
ALL_COUNTRIES = "(all)"


def illicit_rule_comparison(ledger: Ledger) -> DataFrame:
    """Count transfers under each illicit rule by day, hour, form of payment and currency."""
    rules = (IllicitRule.LABELLED, IllicitRule.NOT_NORMAL, IllicitRule.KNOWN)
    count_exprs = {"total_count": count("*")}
    count_exprs |= {f"{rule.value}_count": count_if(is_illicit(rule)) for rule in rules}
    group_keys = [
        "day",
        "hour",
        "form_of_payment",
        "currency_sent",
        "currency_received",
    ]
    dimensions = [
        ("day", col("day").cast("string")),
        ("hour", lpad(col("hour").cast("string"), 2, "0")),
        ("form_of_payment", "form_of_payment"),
        ("currency", "currency_sent"),
        ("currency", "currency_received"),
    ]
    dimension_structs = [
        make_struct(dimension=lit(name), dimension_value=value)
        for name, value in dimensions
    ]
    return (
        ledger.transfers.withColumn("day", col("txn_time").cast("date"))
        .withColumn("hour", hour("txn_time"))
        .groupingSets([[key] for key in group_keys], *group_keys)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select(explode_structs(*dimension_structs), *count_exprs)
        .dropna(subset="dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("known_share", col("known_count") / col("total_count"))
    )


def country_corridors(ledger: Ledger) -> DataFrame:
    """Count transfers by source and destination bank country, with subtotals and a grand total."""
    country_columns = ("source_country", "dest_country")

    def fill_subtotal_label(column: str) -> Column:
        return coalesce(column, lit(ALL_COUNTRIES)).alias(column)

    scopes = array(*map(lit, ("corridor", "source", "dest", "total")))
    return (
        with_banks(ledger.transfers, ledger.banks, "source", "dest")
        .withColumnsRenamed(
            {
                "source_bank_country": country_columns[0],
                "dest_bank_country": country_columns[1],
            }
        )
        .fillna(UNKNOWN_COUNTRY, subset=country_columns)
        .groupBy(*country_columns, "source_account")
        .agg(count("*").alias("transfers"), count_if(is_illicit()).alias("illicit"))
        .cube(*country_columns)
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            F.sum("transfers").alias("transfer_count"),
            F.sum("illicit").alias("illicit_count"),
            count_distinct("source_account").alias("sender_count"),
        )
        .select(
            "scope",
            *map(fill_subtotal_label, country_columns),
            "transfer_count",
            "illicit_count",
            (col("illicit_count") / col("transfer_count")).alias("illicit_share"),
            "sender_count",
        )
    )


def bank_dollar_volume(ledger: Ledger) -> DataFrame:
    """Return the amount sent per bank in US dollars, at the ledger's median exchange rates."""
    positive_amount = when(col("amount_sent") > 0, col("amount_sent"))
    rate = col("rate")

    def sum_in_dollars(column: str) -> Column:
        return coalesce(F.sum(col(column).cast("double") * rate), lit(0.0))

    bank_totals = (
        ledger.transfers.dropna(subset="source_bank")
        .groupBy(
            col("source_bank").alias("bank_id"), col("currency_sent").alias("currency")
        )
        .agg(
            count("*").alias("transfers"),
            count(positive_amount).alias("positive"),
            F.sum(positive_amount).alias("sent"),
            F.sum(when(is_illicit(), positive_amount)).alias("illicit"),
        )
        .join(conversion_rates(ledger.transfers), "currency", "left")
        .groupBy("bank_id")
        .agg(
            F.sum("transfers").alias("transfer_count"),
            F.sum(when(rate.isNull(), 0).otherwise(col("positive"))).alias(
                "converted_count"
            ),
            sum_in_dollars("sent").alias("sent_dollars"),
            sum_in_dollars("illicit").alias("illicit_dollars"),
        )
    )
    return ledger.banks.select("bank_id", "bank_name").join(
        bank_totals, "bank_id", "right"
    )


def account_daily_balance(ledger: Ledger) -> DataFrame:
    """Return each account's inflow, outflow and running net position per currency and day.

    The running sum is over daily aggregates rather than individual transfers, so window
    partitions stay small even for the busiest account.
    """
    group_keys = ["account_id", "currency"]
    is_sent = col("is_sent")
    amount = col("amount")
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("txn_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_balances(df: DataFrame) -> DataFrame:
        daily_totals = df.groupBy(*group_keys, "txn_date").agg(
            total(when(~is_sent, amount)).alias("inflow"),
            total(when(is_sent, amount)).alias("outflow"),
        )
        net_position = F.sum(col("inflow") - col("outflow")).over(running_window)
        return daily_totals.withColumn("net_position", net_position.cast(TOTAL_TYPE))

    legs = explode_legs(
        ledger.transfers.withColumn("txn_date", col("txn_time").cast("date"))
    )
    return apply_per_group(
        legs.select(*group_keys, "txn_date", is_sent, amount).dropna(),
        group_keys,
        compute_balances,
    )
