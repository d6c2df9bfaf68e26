"""Process any number of standard report requests in a single batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    year,
)

from ledgerlens.functions.clock import to_micros
from ledgerlens.functions.transfers import is_between_accounts, total
from ledgerlens.model import Ledger
from ledgerlens.operators.search import filter_between_days
from ledgerlens.operators.views.role_reports import (
    ACTIVITY_COLUMNS,
    ACTIVITY_ROW_LIMIT,
    newest_first,
)
from ledgerlens.operators.views.roles import source_customer
from ledgerlens.plans.running import ledger_order, with_running_aggregates
from ledgerlens.plans.scratch import discarding_intermediates, materialize
from ledgerlens.plans.skew import skew_aware_join
from ledgerlens.sources.publication import StagedOutput

REQUEST_SCHEMA = (
    "report string, request_id string, account_id string, first_day date, last_day date"
)


@discarding_intermediates()
def answer_requests(
    ledger: Ledger, requests: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write one table per report, with each row's `request_id` and `position` in that result.

    `requests` must match `REQUEST_SCHEMA`. A `deposit_history` or `customer_recent_activity` request
    has one row per account. A `currency_volume` request is a single row with its date range.
    """
    report_builders = {
        "deposit_history": _get_deposit_histories,
        "customer_recent_activity": _get_recent_activity,
        "currency_volume": _get_currency_volumes,
    }
    requests, report = materialize(requests), col("report")
    if invalid_request := requests.filter(
        ~report.isin(*report_builders).eqNullSafe(True)
    ).first():
        raise ValueError(
            f"request {invalid_request.request_id} names none of {list(report_builders)}"
        )

    def make_report_job(name: str):
        return lambda: report_builders[name](ledger, requests.filter(report == name))

    output = StagedOutput(requests.sparkSession, folder)
    output.write_each({name: make_report_job(name) for name in report_builders})
    return output.publish()


def _get_requested_accounts(requests: DataFrame) -> DataFrame:
    accounts_df = requests.select("request_id", col("account_id").alias("your_account"))
    return materialize(accounts_df.distinct())


def _get_statements(ledger: Ledger, accounts_df: DataFrame) -> DataFrame:
    statement_df = source_customer(ledger)
    return skew_aware_join(statement_df, accounts_df, ["your_account"]).select(
        "request_id", *statement_df.columns
    )


def _get_deposit_histories(ledger: Ledger, requests: DataFrame) -> DataFrame:
    deposit_ledger = ledger.replace(
        transfers=ledger.transfers.filter(~is_between_accounts())
    )
    deposits_df = materialize(
        _get_statements(deposit_ledger, _get_requested_accounts(requests))
    )
    deposits_df = deposits_df.withColumn("tick", to_micros("txn_time"))
    numbered_df = with_running_aggregates(
        deposits_df, ["request_id"], ledger_order().reversed(), position=(F.sum, lit(1))
    )
    return numbered_df.drop("tick")


def _get_recent_activity(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Select each request's latest transfers by time and id, then enrich only those rows."""
    accounts_df = _get_requested_accounts(requests)
    transfers_df = ledger.transfers
    outgoing_df = transfers_df.select("transaction_id", "txn_time", "source_account")
    candidates_df = skew_aware_join(
        outgoing_df,
        accounts_df.toDF("request_id", "source_account"),
        ["source_account"],
    )
    latest_ids_df = materialize(
        _get_latest_per_request(candidates_df).select(
            col("transaction_id").alias("picked")
        )
    )
    selected_df = transfers_df.join(
        latest_ids_df, col("transaction_id").eqNullSafe(col("picked")), "left_semi"
    )
    latest_df = _get_latest_per_request(
        _get_statements(ledger.replace(transfers=materialize(selected_df)), accounts_df)
    )
    return latest_df.select(
        "request_id", *ACTIVITY_COLUMNS, col("position").cast("bigint")
    )


def _get_latest_per_request(df: DataFrame) -> DataFrame:
    """Return the latest rows for each request. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("request_id").orderBy(newest_first())
    )
    return df.withColumn("position", row_number).filter(
        col("position") <= ACTIVITY_ROW_LIMIT
    )


def _get_currency_volumes(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Pre-aggregate transfers by day, then join each request to the totals on the years it spans."""
    periods_df = requests.select("request_id", "first_day", "last_day").distinct()
    date_bounds = periods_df.agg(
        unix_date(F.min("first_day")), unix_date(F.max("last_day"))
    ).first()
    first_day, last_day = (
        date_from_unix_date(lit(epoch_day).cast("int")) for epoch_day in date_bounds
    )
    daily_totals_df = (
        filter_between_days(ledger.transfers, first_day, last_day)
        .dropna(subset=["amount_sent", "currency_sent"])
        .groupBy(col("txn_time").cast("date").alias("day"), "currency_sent")
        .agg(total("amount_sent").alias("sent"))
        .withColumn("year", year("day"))
    )
    years = explode(sequence(year("first_day"), year("last_day")))
    row_number = F.row_number().over(
        Window.partitionBy("request_id").orderBy("currency_sent")
    )
    return (
        skew_aware_join(
            periods_df.withColumn("year", years), materialize(daily_totals_df), ["year"]
        )
        .filter(col("day").between(col("first_day"), col("last_day")))
        .groupBy("request_id", "currency_sent")
        .agg(total("sent").alias("total_currency_value"))
        .withColumn("position", row_number.cast("bigint"))
    )
