"""Tests for model accuracy on held-out transfers and agreement with reference calculations."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit, when

from ledgerlens import open_ledger
from ledgerlens.functions.labels import is_flagged
from ledgerlens.operators.learning import queries, transfer_models
from tests.support import (
    AWKWARD,
    EMPTY,
    LARGER,
    SPLIT,
    SUPPLIED,
    assert_rows_equal,
    parametrize_ledgers,
    collect_rows,
    make_transfer,
    write_tables,
)

LATER_TRANSFERS_SQL = (
    "SELECT transaction_id, pattern_id FROM transfers WHERE txn_time >= '2022-09-01'"
)

ACCOUNT_BEHAVIOUR_SQL = """
SELECT account_id, account_type, coalesce(sent, 0), coalesce(received, 0), coalesce(recipients, 0),
       coalesce(senders, 0), coalesce(at_night, 0), coalesce(switches, 0)
FROM bank_accounts
LEFT JOIN (SELECT source_account account_id, count(*) sent, count(DISTINCT dest_account) recipients,
                  count(*) FILTER (hour(txn_time) < 5) at_night,
                  count(*) FILTER (currency_sent <> currency_received) switches
           FROM transfers GROUP BY 1) USING (account_id)
LEFT JOIN (SELECT dest_account account_id, count(*) received, count(DISTINCT source_account) senders
           FROM transfers GROUP BY 1) USING (account_id)
"""


@parametrize_ledgers(queries.learn_illicit_score, LARGER, SPLIT, EMPTY)
def test_every_held_out_transfer_gets_one_probability(run):
    assert sorted(row[0] for row in run.rows()) == sorted(
        dict(run.sql(LATER_TRANSFERS_SQL))
    )
    assert all(0 <= score <= 1 for _, score in run.rows())


@parametrize_ledgers(queries.learn_illicit_score, LARGER)
def test_illicit_score_held_out_auc_exceeds_threshold(run):
    labels = dict(run.sql(LATER_TRANSFERS_SQL))
    illicit_scores = np.array(
        [score for txn_id, score in run.rows() if labels[txn_id] in range(11, 19)]
    )
    normal_scores = np.array(
        [score for txn_id, score in run.rows() if labels[txn_id] == 10]
    )
    assert (
        len(illicit_scores) >= 200
        and (illicit_scores[:, None] > normal_scores).mean() > 0.9
    )


@parametrize_ledgers(queries.learn_pattern_type, LARGER, SPLIT, EMPTY)
def test_every_held_out_flagged_transfer_gets_one_pattern(run):
    flagged_ids = [
        txn_id
        for txn_id, label in run.sql(LATER_TRANSFERS_SQL)
        if label in (None, *range(11, 19))
    ]
    assert sorted(row[0] for row in run.rows()) == sorted(flagged_ids)
    assert all(11 <= pattern <= 18 for _, pattern in run.rows())


@parametrize_ledgers(queries.learn_pattern_type, LARGER)
def test_pattern_type_held_out_accuracy_exceeds_threshold(run):
    labels = dict(run.sql(LATER_TRANSFERS_SQL))
    is_correct = [
        labels[txn_id] == pattern for txn_id, pattern in run.rows() if labels[txn_id]
    ]
    assert len(is_correct) >= 200 and np.mean(is_correct) > 0.55


def test_features_do_not_leak_labels(spark, folders):
    ledger = open_ledger(spark, folders[AWKWARD])
    masked_label = when(is_flagged(), 13).otherwise(10)
    relabelled = ledger.replace(
        transfers=ledger.transfers.withColumn("pattern_id", masked_label)
    )
    unlabelled = ledger.replace(
        transfers=ledger.transfers.withColumn("pattern_id", lit(10))
    )
    illicit_features = transfer_models.illicit_features
    pattern_features = transfer_models.pattern_features
    for before_df, after_df in [
        (illicit_features(ledger), illicit_features(unlabelled)),
        (pattern_features(ledger.transfers), pattern_features(relabelled.transfers)),
    ]:
        assert_rows_equal(
            collect_rows(before_df.drop("pattern_id")),
            collect_rows(after_df.drop("pattern_id")),
        )


def test_models_predict_without_illicit_training_examples(spark, tmp_path):
    null_transfer = dict.fromkeys(make_transfer(0, 0, "A", "B"))
    null_transfer.update(transaction_id=2, txn_time=datetime(2022, 9, 1))
    folder = write_tables(
        tmp_path, transfers=[make_transfer(1, -500, "A", "B"), null_transfer]
    )
    ((txn_id, score),) = collect_rows(queries.learn_illicit_score(spark, folder))
    assert txn_id == 2 and 0 <= score <= 1
    ((txn_id, pattern),) = collect_rows(queries.learn_pattern_type(spark, folder))
    assert txn_id == 2 and 11 <= pattern <= 18


@parametrize_ledgers(queries.learn_account_segments, LARGER, AWKWARD, EMPTY)
def test_accounts_with_equal_counts_share_a_segment(run):
    expected_counts = [(row[0], *row[2:6]) for row in run.sql(ACCOUNT_BEHAVIOUR_SQL)]
    assert_rows_equal([row[:5] for row in run.rows()], expected_counts)
    assert len({row[1:5] for row in run.rows()}) == len({row[1:] for row in run.rows()})
    assert all(0 <= segment <= 7 for (segment,) in run.rows("segment"))


@pytest.mark.parametrize(
    ("transfers", "segments"), [([], 1), ([make_transfer(1, 0, "A", "B")], 3)]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, transfers, segments
):
    accounts = [(name, None, None) for name in "ABCD"]
    folder = write_tables(tmp_path, transfers=transfers, bank_accounts=accounts)
    assignments = collect_rows(queries.learn_account_segments(spark, folder), "segment")
    assert len(assignments) == 4 and len(set(assignments)) == segments


@parametrize_ledgers(queries.learn_account_segments, SUPPLIED, LARGER)
def test_segments_have_low_within_cluster_variance(run):
    points = np.log1p([row[1:5] for row in run.rows()])
    _, assignments = np.unique([row[5] for row in run.rows()], return_inverse=True)
    centroids = np.array(
        [
            points[assignments == index].mean(axis=0)
            for index in range(assignments.max() + 1)
        ]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == assignments
    ).mean() > 0.97
    assert ((points - centroids[assignments]) ** 2).sum() < 0.23 * len(
        points
    ) * points.var(axis=0).sum()


@parametrize_ledgers(queries.learn_account_anomalies, SUPPLIED, AWKWARD, SPLIT, EMPTY)
def test_anomaly_scores_are_squared_mahalanobis_distances(run):
    accounts = run.sql(ACCOUNT_BEHAVIOUR_SQL)
    expected = {}
    for account_type in {row[1] for row in accounts}:
        peers = [row for row in accounts if row[1] == account_type]
        points = np.log1p([row[2:] for row in peers])
        centred = points - points.mean(axis=0)
        inv_covariance = np.linalg.inv(
            centred.T @ centred / len(peers) + 0.01 * np.eye(6)
        )
        expected |= {
            row[:2]: offset @ inv_covariance @ offset
            for row, offset in zip(peers, centred)
        }
    assert run.table.num_rows == len(expected)
    assert {row[:2]: row[2] for row in run.rows()} == pytest.approx(
        expected, rel=1e-9, abs=1e-9
    )
