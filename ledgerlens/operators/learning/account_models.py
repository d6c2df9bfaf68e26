"""Account-level models: detector weights, behavioural segmentation and anomaly scoring."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    lit,
    log1p,
    struct,
    when,
)

from ledgerlens.functions.transfers import is_within_hours, is_cross_currency
from ledgerlens.model import Ledger
from ledgerlens.operators.casework.evaluation import add_implicated_flag
from ledgerlens.operators.detectors.risk import DETECTORS
from ledgerlens.operators.flows import explode_legs
from ledgerlens.plans.frames import explode_structs, make_struct
from ledgerlens.plans.scratch import ScratchTable, materialize
from ledgerlens.plans.skew import skew_aware_join

SEGMENT_FEATURES = ("sent_count", "received_count", "recipient_count", "sender_count")
ANOMALY_FEATURES = (*SEGMENT_FEATURES, "night_count", "switch_count")


def build_account_features(ledger: Ledger) -> DataFrame:
    """Compute `ANOMALY_FEATURES` for every account, including inactive ones, without using labels."""
    is_sent = col("is_sent")

    def value_if(condition: Column, column: str) -> Column:
        return when(condition, col(column))

    counts = (
        explode_legs(ledger.transfers)
        .groupBy("account_id", "is_sent", "counterparty")
        .agg(
            F.count("*").alias("transfers"),
            count_if(is_within_hours(0, 5)).alias("at_night"),
            count_if(is_cross_currency()).alias("switches"),
        )
        .groupBy("account_id")
        .agg(
            F.sum(value_if(is_sent, "transfers")).alias("sent_count"),
            F.sum(value_if(~is_sent, "transfers")).alias("received_count"),
            F.count(value_if(is_sent, "counterparty")).alias("recipient_count"),
            F.count(value_if(~is_sent, "counterparty")).alias("sender_count"),
            F.sum(value_if(is_sent, "at_night")).alias("night_count"),
            F.sum(value_if(is_sent, "switches")).alias("switch_count"),
        )
    )
    return ledger.bank_accounts.join(counts, "account_id", "left").fillna(0)


def fit_risk_weights(
    scores: DataFrame, transfers: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Estimate each detector flag's odds ratio for an account being implicated.

    The logistic regression minimises mean log loss plus `l2_penalty` times the squared weights.
    Nine flags and a label have only 1,024 combinations, so Spark counts the accounts in each and
    the model is fitted exactly to those counts. Returns no rows if only one class is present.
    """
    grouped_counts = (
        add_implicated_flag(scores, transfers)
        .groupBy(*DETECTORS, "is_implicated")
        .count()
    )
    frequency_table = np.array(sorted(grouped_counts.collect()), dtype=float).reshape(
        -1, len(DETECTORS) + 2
    )
    design_matrix = np.column_stack(
        [frequency_table[:, :-2], np.ones(len(frequency_table))]
    )
    labels = frequency_table[:, -2]
    account_counts = frequency_table[:, -1]
    has_both_classes = len(set(labels)) == 2
    weights = np.zeros(design_matrix.shape[1])
    if has_both_classes:
        weights = _fit_logistic(
            design_matrix, labels, account_counts / account_counts.sum(), l2_penalty
        )
    terms = [
        make_struct(
            term=lit(term),
            flagged_accounts=lit(count).cast("long"),
            odds_ratio=lit(odds_ratio),
        )
        for term, count, odds_ratio in zip(
            [*DETECTORS, "intercept"], account_counts @ design_matrix, np.exp(weights)
        )
    ]
    return scores.sparkSession.range(int(has_both_classes), numPartitions=1).select(
        explode_structs(*terms)
    )


def _fit_logistic(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit a logistic regression using Newton's method with step halving.

    The last column of `design_matrix` is the intercept, which is not regularised.
    """
    ridge = np.append(np.full(design_matrix.shape[1] - 1, 2 * l2_penalty), 0)

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = (
            design_matrix.T @ (sample_weights * (probabilities - labels))
            + ridge * weights
        )
        hessian = (
            design_matrix.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ design_matrix + np.diag(ridge)
        step = np.linalg.lstsq(hessian, gradient)[0]
        while loss(weights - step) > loss(weights) + 1e-15:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-12:
            break
    return weights


def cluster_accounts(
    ledger: Ledger, centroids_path: str, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster accounts with k-means on log-transformed `SEGMENT_FEATURES` and write the centroids.

    Most accounts have the same feature values as many others, so the model is fitted on the
    distinct points, weighted by account count.
    """
    log_features = [log1p(feature) for feature in SEGMENT_FEATURES]
    feature_vector = array_to_vector(array(*log_features))
    accounts = materialize(
        build_account_features(ledger).select("account_id", *SEGMENT_FEATURES)
    )
    distinct_points = ScratchTable(
        accounts.groupBy(*SEGMENT_FEATURES)
        .count()
        .sortWithinPartitions(*SEGMENT_FEATURES)
    )
    if distinct_points.count:
        # Only the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=60,
            tol=0.01,
            weightCol="count",
            solver="row",
        )
        model = kmeans.setPredictionCol("segment").fit(
            distinct_points.rows.withColumn("features", feature_vector)
        )
        assignments = model.transform(
            accounts.withColumn("features", feature_vector)
        ).drop("features")
    else:
        assignments = accounts.withColumn("segment", lit(0))
    centroid_columns = [
        avg(log_feature).alias(f"log_{feature}")
        for log_feature, feature in zip(log_features, SEGMENT_FEATURES)
    ]
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("accounts"), *centroid_columns
    )
    centroids.write.parquet(centroids_path)
    return assignments


def score_account_anomalies(ledger: Ledger, added_variance: float = 0.01) -> DataFrame:
    """Score each account by its squared Mahalanobis distance from the mean of its account type.

    Uses log-transformed `ANOMALY_FEATURES`. `added_variance` is added to the covariance diagonal
    to keep the matrix invertible when an account type has zero variance in some direction.
    """
    feature_indices = range(len(ANOMALY_FEATURES))
    upper_triangle = list(combinations_with_replacement(feature_indices, 2))
    features = materialize(
        build_account_features(ledger).select(
            "account_id",
            "account_type",
            *(
                log1p(feature).alias(f"x{i}")
                for i, feature in enumerate(ANOMALY_FEATURES)
            ),
        )
    )
    # Wrapping the join key in a struct makes it null-safe, so accounts with a null type still match.
    features = features.withColumn("peers", struct("account_type"))
    mean_exprs = [f"avg(x{i}) AS mean{i}" for i in feature_indices]
    covariance_exprs = [
        f"covar_pop(x{i}, x{j}) + {added_variance * (i == j)}D AS m{i}{j}"
        for i, j in upper_triangle
    ]
    group_stats = features.groupBy("peers").agg(
        *map(expr, mean_exprs + covariance_exprs)
    )
    for pivot in feature_indices:
        group_stats = group_stats.withColumns(
            {f"m{i}{j}": _sweep_cell(i, j, pivot) for i, j in upper_triangle}
        )
    terms = [
        f"{1 + (i != j)} * m{i}{j} * (x{i} - mean{i}) * (x{j} - mean{j})"
        for i, j in upper_triangle
    ]
    squared_distance = -expr(" + ".join(terms))
    return skew_aware_join(features, materialize(group_stats), ["peers"]).select(
        "account_id",
        "account_type",
        when(squared_distance < 1e-9, 0.0)
        .otherwise(squared_distance)
        .alias("anomaly_score"),
    )


def _sweep_cell(i: int, j: int, pivot: int) -> Column:
    """Return cell (i, j) of a symmetric matrix after applying the sweep operator at `pivot`.

    Sweeping every pivot yields the negated inverse of the matrix.
    """

    def cell_name(row: int, column: int) -> str:
        return f"m{min(row, column)}{max(row, column)}"

    if i == j == pivot:
        return expr(f"-1 / {cell_name(i, j)}")
    if pivot in (i, j):
        return expr(f"{cell_name(i, j)} / {cell_name(pivot, pivot)}")
    return expr(
        f"{cell_name(i, j)} - {cell_name(i, pivot)} * {cell_name(pivot, j)} / {cell_name(pivot, pivot)}"
    )
