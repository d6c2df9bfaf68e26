"""Jobs that run a set of analyses and write each result to its own subdirectory.

The output directory must not already exist, and is published only after all results are written.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    row_number,
    substring_index,
)

from ledgerlens.model import TOTAL_TYPE, Ledger
from ledgerlens.operators.casework import work_list
from ledgerlens.operators.detectors import risk
from ledgerlens.operators.reports import standard
from ledgerlens.operators.views import catalog, role_reports
from ledgerlens.plans.frames import union_all
from ledgerlens.plans.numbering import number_in_order
from ledgerlens.plans.scratch import discarding_intermediates
from ledgerlens.plans.sizing import rebalance_for_write
from ledgerlens.sources.publication import StagedOutput


@dataclass(frozen=True)
class Report:
    """A standard report's builder function, key columns and primary metric column."""

    build: Callable[[Ledger], DataFrame]
    key: Sequence[str]
    figure: str


def _build_deposit_history(ledger: Ledger) -> DataFrame:
    statement = role_reports.build_customer_statement(
        ledger, role_reports.DEPOSIT_ACCOUNTS
    )
    return role_reports.deposit_history(statement)


REPORTS = {
    "deposit_history": Report(
        _build_deposit_history, ["transaction_id"], "amount_sent"
    ),
    "top_illicit_banks": Report(
        standard.top_illicit_banks, ["bank_id"], "illicit_transactions"
    ),
    "account_type_implication": Report(
        standard.account_type_implication, ["account_type"], "implicated_accounts"
    ),
    "top_launderer_countries": Report(
        standard.top_launderer_countries, ["country"], "unique_launderer_accounts"
    ),
    "peak_laundering_times": Report(
        standard.peak_laundering_times, ["txn_time"], "laundering_instance_counter"
    ),
    "pattern_frequency": Report(standard.pattern_frequency, ["pattern_name"], "rate"),
    "top_payment_forms": Report(
        standard.top_payment_forms, ["form_of_payment"], "rate"
    ),
    "currency_volume": Report(
        standard.currency_volume, ["currency_sent"], "total_currency_value"
    ),
    "illicit_currency_usage": Report(
        standard.illicit_currency_usage, ["currency"], "rate"
    ),
    "account_pair_activity": Report(
        standard.account_pair_activity,
        ["source_account", "dest_account"],
        "illicit_transaction_count",
    ),
}

# Maps each role to its view name and the report built on that view.
ROLE_REPORTS = {
    "customer": ("SOURCE_CUSTOMER", role_reports.recent_activity),
    "teller": ("TELLER", role_reports.fx_fees),
    "auditor": ("AUDITOR", role_reports.illicit_fx),
}

_RISK_SCORE_NAME = "account_risk_score"
_VIEW_REGISTRATION_LOCK = threading.Lock()


@discarding_intermediates()
def publish_reports(ledger: Ledger, output_folder: str) -> dict[str, DataFrame]:
    """Write the ten standard reports, each with a `position` column recording its sort order."""

    def build_with_position(report: Report) -> DataFrame:
        return number_in_order(report.build(ledger), "position")

    output = StagedOutput(ledger.transfers.sparkSession, output_folder)
    output.write_each(
        {name: partial(build_with_position, report) for name, report in REPORTS.items()}
    )
    return output.publish()


def summarize_reports(published_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the published reports into one DataFrame with each row's key and primary metric."""

    def format_key(first_col: str, *other_cols: str) -> Column:
        text = col(first_col).cast("string")
        # Truncate timestamps to whole seconds.
        text = substring_index(text, ".", 1) if first_col == "txn_time" else text
        return concat_ws(">", text, *other_cols) if other_cols else text

    return union_all(
        df.select(
            lit(name).alias("report"),
            "position",
            format_key(*REPORTS[name].key).alias("subject"),
            col(REPORTS[name].figure).cast(TOTAL_TYPE).alias("figure"),
        )
        for name, df in published_reports.items()
    )


def publish_role_reports(ledger: Ledger, output_folder: str) -> dict[str, DataFrame]:
    """Register the customer, teller and auditor views and write a report for each."""
    spark = ledger.transfers.sparkSession
    output = StagedOutput(spark, output_folder)
    # A concurrent job in this session may register the same view names for a different ledger.
    with _VIEW_REGISTRATION_LOCK:
        catalog.publish(ledger, [view_name for view_name, _ in ROLE_REPORTS.values()])
        views = {
            view_name: spark.table(view_name) for view_name, _ in ROLE_REPORTS.values()
        }
    # An unpartitioned window is safe here because each report is already limited to a few rows.
    position = (
        row_number().over(Window.orderBy(role_reports.newest_first())).cast("bigint")
    )

    def build_role_report(
        view_name: str, report_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return report_fn(views[view_name].drop(*catalog.SQL_ALIASES)).withColumn(
            "position", position
        )

    output.write_each(
        {role: partial(build_role_report, *spec) for role, spec in ROLE_REPORTS.items()}
    )
    return output.publish()


@discarding_intermediates()
def publish_findings(
    ledger: Ledger,
    output_folder: str,
    policy: risk.RiskPolicy = risk.DEFAULT_POLICY,
    work_list_size: int = 50,
) -> DataFrame:
    """Write every detector's complete findings, the risk scores and the analysts' work list.

    Returns the work list, which contains each detector's top accounts by signal strength. Scores
    are computed from the stored findings, so each detector runs only once.
    """
    transfers = ledger.transfers
    output = StagedOutput(transfers.sparkSession, output_folder)

    def run_detector(name: str) -> DataFrame:
        return rebalance_for_write(policy.findings(name, transfers))

    with risk.sharing_heavy_accounts(transfers):
        detector_tasks = {
            f"detect_{name}": partial(run_detector, name) for name in risk.DETECTORS
        }
        findings = output.write_each(detector_tasks)
    strengths = work_list.compute_signal_strengths(
        {name: findings[f"detect_{name}"] for name in risk.DETECTORS}
    )
    scores = output.write(
        _RISK_SCORE_NAME, risk.score_flags(ledger.bank_accounts, strengths, policy)
    )

    detector_signals = strengths.withColumn(
        "detector", concat(lit("detect_"), "detector")
    )
    score_signals = scores.select(lit(_RISK_SCORE_NAME), "account_id", "risk_score")
    output.write(
        "work_list",
        work_list.top_accounts_per_detector(
            detector_signals.union(score_signals), work_list_size
        ),
    )
    return output.publish()["work_list"]
