"""Case files for investigators, with one row per implicated account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    row_number,
    sort_array,
    struct,
)

from ledgerlens.functions.labels import is_illicit
from ledgerlens.model import Ledger
from ledgerlens.operators.flows import explode_distinct_legs
from ledgerlens.plans.skew import skew_aware_join


def build_case_files(
    ledger: Ledger, scores: DataFrame, max_counterparties: int = 5
) -> DataFrame:
    """Return each implicated account's attributes, risk score and illicit transfer summary."""
    illicit_legs = explode_distinct_legs(ledger.transfers.filter(is_illicit()))
    summary = (
        skew_aware_join(
            illicit_legs, ledger.laundering_patterns, ["pattern_id"], "left"
        )
        .groupBy("account_id")
        .agg(
            count("*").alias("illicit_count"),
            F.min("txn_time").alias("first_time"),
            F.max("txn_time").alias("last_time"),
            # There are eight illicit codes, so this set holds at most eight names.
            sort_array(collect_set("pattern_name")).alias("pattern_names"),
        )
    )
    account_details = skew_aware_join(
        ledger.bank_accounts, ledger.banks, ["bank_id"], "left"
    )
    return (
        summary.join(
            _top_counterparties(illicit_legs, max_counterparties), "account_id", "left"
        )
        .join(account_details, "account_id", "left")
        .join(scores, "account_id", "left")
        .select(
            "account_id",
            "account_type",
            "country",
            "risk_score",
            "illicit_count",
            "first_time",
            "last_time",
            "pattern_names",
            coalesce("top_partners", array()).alias("top_partners"),
        )
    )


def _top_counterparties(illicit_legs: DataFrame, limit: int) -> DataFrame:
    """Return each account's top `limit` counterparties by transfer count.

    Spark applies the rank limit in each task before the shuffle, which limits skew from hub accounts.
    """
    rank_window = Window.partitionBy("account_id").orderBy(
        desc("count"), "counterparty"
    )
    sorted_by_rank = sort_array(collect_list(struct("rank", "counterparty")))
    return (
        illicit_legs.filter(col("counterparty") != col("account_id"))
        .groupBy("account_id", "counterparty")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= limit)
        .groupBy("account_id")
        .agg(sorted_by_rank.getField("counterparty").alias("top_partners"))
    )
