"""Append-only alerts that are raised for individual transfers as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.labels import is_illicit
from ledgerlens.functions.transfers import is_cross_currency
from ledgerlens.model import TRANSFER_VALUE_COLUMNS, Ledger
from ledgerlens.operators.detectors.amounts import is_unusual_rate
from ledgerlens.operators.exchange import CURRENCY_PAIR, compare_with_usual, usual_rates
from ledgerlens.operators.views.role_reports import filter_illicit_currency_switches
from ledgerlens.operators.views.roles import auditor
from ledgerlens.sources.batches import BatchTable
from ledgerlens.streaming.jobs import AppendOnlyAlertJob, to_schema_string


class AuditorAlerts(AppendOnlyAlertJob):
    """Alerts for illicit cross-currency transfers, deduplicated and with account ids omitted.

    Bank and pattern names are looked up in `ledger`.
    """

    def __init__(self, spark: SparkSession, folder: str, ledger: Ledger) -> None:
        super().__init__(spark, folder)
        self._ledger = ledger

    def alerts(self, transfers: DataFrame) -> DataFrame:
        illicit_fx_df = transfers.filter(is_illicit() & is_cross_currency())
        deduplicated_df = illicit_fx_df.dropDuplicates(
            [*TRANSFER_VALUE_COLUMNS, "pattern_id"]
        )
        auditor_view = auditor(self._ledger.replace(transfers=deduplicated_df))
        return filter_illicit_currency_switches(auditor_view).drop("legal_status")


class UnusualRateAlerts(AppendOnlyAlertJob):
    """Alerts for outlier exchange rates, against a baseline computed once from `history` and stored."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: Ledger,
        tolerance: float = 0.10,
        min_samples: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._is_unusual = is_unusual_rate(tolerance, min_samples)
        schema = to_schema_string(usual_rates(self._no_input()))
        self._rates = BatchTable(spark, f"{folder}/usual_rates", schema)
        if not self._rates.has("history"):
            self._rates.commit("history", usual_rates(history.transfers))

    def alerts(self, transfers: DataFrame) -> DataFrame:
        return (
            compare_with_usual(transfers, self._rates.read())
            .filter(self._is_unusual)
            .select(
                "transaction_id",
                "source_account",
                *CURRENCY_PAIR,
                "exchange_rate",
                "median_rate",
                "deviation",
            )
        )
