"""Entry points that run the reports on a stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.reports import standard, volumes
from ledgerlens.sources.tables import open_ledger


def top_illicit_banks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five banks with the most illicit transfers."""
    return standard.top_illicit_banks(open_ledger(spark, folder))


def account_type_implication(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of individual and corporate accounts that are implicated."""
    return standard.account_type_implication(open_ledger(spark, folder))


def top_launderer_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five countries with the most implicated accounts."""
    return standard.top_launderer_countries(open_ledger(spark, folder))


def peak_laundering_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty timestamps with the most labelled transfers."""
    return standard.peak_laundering_times(open_ledger(spark, folder))


def pattern_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rank laundering patterns by transfer count."""
    return standard.pattern_frequency(open_ledger(spark, folder))


def top_payment_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent forms of payment among labelled transfers."""
    return standard.top_payment_forms(open_ledger(spark, folder))


def currency_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total amount sent per currency from 3 through 8 September 2022."""
    return standard.currency_volume(open_ledger(spark, folder))


def illicit_currency_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank currencies by how often they appear in labelled transfers."""
    return standard.illicit_currency_usage(open_ledger(spark, folder))


def account_pair_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty account pairs with the most illicit transfers."""
    return standard.account_pair_activity(open_ledger(spark, folder))


def illicit_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare transfer counts under the three illicit rules."""
    return volumes.illicit_rule_comparison(open_ledger(spark, folder))


def country_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfer count and illicit share per country pair."""
    return volumes.country_corridors(open_ledger(spark, folder))


def bank_dollar_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and illicit amounts sent per bank, in US dollars."""
    return volumes.bank_dollar_volume(open_ledger(spark, folder))


def account_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily inflow, outflow and net position per account and currency."""
    return volumes.account_daily_balance(open_ledger(spark, folder))
