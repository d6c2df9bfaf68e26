"""Queries that train and apply the models on the ledger in a folder.

Models and segment centroids are written to new folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ledgerlens.operators.learning import account_models, transfer_models
from ledgerlens.plans.scratch import new_scratch_path
from ledgerlens.sources.tables import open_ledger, open_transfers


def learn_illicit_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score transfers since September 2022 for laundering risk, training on earlier ones."""
    features = transfer_models.illicit_features(open_ledger(spark, folder))
    model_path = new_scratch_path(spark, "illicit-model")
    transfer_models.train_illicit_model(features, model_path)
    return transfer_models.score_transfers(features, model_path)


def learn_pattern_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the pattern of each flagged transfer since September 2022, training on earlier ones."""
    features = transfer_models.pattern_features(open_transfers(spark, folder))
    model_path = new_scratch_path(spark, "pattern-model")
    transfer_models.train_pattern_model(features, model_path)
    return transfer_models.predict_patterns(features, model_path)


def learn_account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to a behavioural segment."""
    centroids_path = new_scratch_path(spark, "segment-centres")
    return account_models.cluster_accounts(open_ledger(spark, folder), centroids_path)


def learn_account_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's anomaly score relative to accounts of the same type."""
    return account_models.score_account_anomalies(open_ledger(spark, folder))
