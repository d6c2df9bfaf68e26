"""Classifiers that train on labelled history and score later transfers.

Features never use the label of the transfer being scored. They go through feature hashing, so
nulls and categories unseen during training need no special handling.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    unix_date,
)

from ledgerlens.functions.labels import is_flagged, is_illicit
from ledgerlens.functions.transfers import is_between_accounts, is_cross_currency
from ledgerlens.model import (
    FIRST_PATTERN_ID,
    HISTORY_END,
    NORMAL_PATTERN_ID,
    PATTERN_IDS,
    Ledger,
)
from ledgerlens.operators.flows import explode_legs
from ledgerlens.operators.search import filter_before_day, filter_since_day
from ledgerlens.operators.views.roles import with_banks, with_sender_type
from ledgerlens.plans.frames import union_all
from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.sizing import ensure_min_parallelism
from ledgerlens.plans.skew import skew_aware_join_all, apply_per_group

_CONTEXT_COLUMNS = ("transaction_id", "txn_time", "pattern_id")
_COUNT_FEATURES = [
    f"{side}_{direction}"
    for side in ("source", "dest")
    for direction in ("sent", "received")
]
_NUM_HASHED_FEATURES = 1 << 12
_MAX_ITERATIONS = 2**31 - 1


def illicit_features(ledger: Ledger) -> DataFrame:
    """Build payment, sender, bank and account activity features for each timestamped transfer."""
    periods = {"days": (-1, 0), "month": (-27, 0)}
    transfers = with_banks(
        ensure_min_parallelism(ledger.transfers), ledger.banks, "source", "dest"
    )
    amount = col("amount_sent")
    features = _with_account_activity(transfers, periods, ledger.bank_accounts).select(
        *_CONTEXT_COLUMNS,
        "form_of_payment",
        "currency_sent",
        "account_type",
        "source_bank_country",
        "dest_bank_country",
        floor(hour("txn_time") / 3).cast("string").alias("time_of_day"),
        log1p(greatest(amount.cast("double"), lit(0.0))).alias("size"),
        (amount % 1000 == 0).alias("is_even"),
        is_between_accounts().alias("changes_hands"),
        is_cross_currency().alias("switches_currency"),
        *(
            log1p(f"{name}_{p}").alias(f"{name}_{p}")
            for name in _COUNT_FEATURES
            for p in periods
        ),
    )
    return materialize(features)


def train_illicit_model(
    features: DataFrame, model_path: str, before: date = HISTORY_END
) -> None:
    """Train and save an illicit vs. normal classifier on the output of `illicit_features`."""
    has_known_label = is_illicit() | (col("pattern_id") == NORMAL_PATTERN_ID)
    training_df = filter_before_day(features, before).filter(has_known_label)
    _fit_pipeline(training_df, is_illicit(), classes=2).write().save(model_path)


def score_transfers(
    features: DataFrame, model_path: str, since: date = HISTORY_END
) -> DataFrame:
    """Return the saved model's probability that each transfer from `since` onward is illicit."""
    predictions = PipelineModel.load(model_path).transform(
        filter_since_day(features, since)
    )
    return predictions.select(
        "transaction_id", vector_to_array("probability")[1].alias("score")
    )


def pattern_features(transfers: DataFrame) -> DataFrame:
    """Build features for each timestamped flagged transfer from its accounts' flagged activity.

    Patterns differ in how many transfers each of the two accounts sends and receives, so these
    counts are binned into categorical features: individually, crossed per account, and crossed
    over both accounts.
    """
    periods = {"near": (-1, 1), "wide": (-3, 3)}

    def bin_counts(
        period: str, count_names: list[str], thresholds: list[int]
    ) -> Column:
        values = [col(f"{name}_{period}") for name in count_names]
        bins = [
            sum((value >= threshold).cast("int") for threshold in thresholds)
            for value in values
        ]
        return concat_ws("-", *bins).alias("_".join([*count_names, period]))

    bin_specs = [([name], [1, 2, 3, 4, 5, 7]) for name in _COUNT_FEATURES]
    bin_specs += [
        (_COUNT_FEATURES[:2], [1, 2, 4]),
        (_COUNT_FEATURES[2:], [1, 2, 4]),
        (_COUNT_FEATURES, [1, 2]),
    ]
    features = _with_account_activity(transfers.filter(is_flagged()), periods).select(
        *_CONTEXT_COLUMNS,
        *(bin_counts(period, *spec) for period in periods for spec in bin_specs),
    )
    return materialize(features)


def train_pattern_model(
    features: DataFrame, model_path: str, before: date = HISTORY_END
) -> None:
    """Train and save a pattern classifier on the classified transfers in `pattern_features`."""
    training_df = filter_before_day(features, before).filter(is_illicit())
    label = col("pattern_id") - FIRST_PATTERN_ID
    _fit_pipeline(
        training_df, label, classes=len(PATTERN_IDS), penalty=0.01
    ).write().save(model_path)


def predict_patterns(
    features: DataFrame, model_path: str, since: date = HISTORY_END
) -> DataFrame:
    """Predict the pattern of each flagged transfer from `since` onward using the saved model."""
    predictions = PipelineModel.load(model_path).transform(
        filter_since_day(features, since)
    )
    pattern_id = col("prediction").cast("bigint") + FIRST_PATTERN_ID
    return predictions.select(
        "transaction_id", pattern_id.alias("predicted_pattern_id")
    )


def _with_account_activity(
    transfers: DataFrame,
    periods: Mapping[str, tuple[int, int]],
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Add rolling transfer counts named `<source or dest>_<sent or received>_<period>`.

    Each period is a range of day offsets from the transfer's date. If `accounts` is given, the
    sender's account type is added too, which avoids another shuffle of the wide transfer rows.
    """
    dated_transfers = transfers.dropna(subset="txn_time").withColumn(
        "day", unix_date(col("txn_time").cast("date"))
    )
    day_window = Window.partitionBy("account_id").orderBy("day")
    rolling_counts = {
        f"{direction}_{period}": F.sum(direction).over(
            day_window.rangeBetween(*offsets)
        )
        for direction in ("sent", "received")
        for period, offsets in periods.items()
    }

    def compute_rolling_counts(df: DataFrame) -> DataFrame:
        daily_counts = df.groupBy("account_id", "day").agg(
            count_if("is_sent").alias("sent"),
            count_if(~col("is_sent")).alias("received"),
        )
        return daily_counts.withColumns(rolling_counts).select(
            "account_id", "day", *rolling_counts
        )

    legs = explode_legs(dated_transfers).select("account_id", "day", "is_sent")
    activity = materialize(
        apply_per_group(legs, ["account_id"], compute_rolling_counts)
    )
    join_keys = {side: [f"{side}_account", "day"] for side in ("source", "dest")}
    senders, recipients = (
        activity.toDF(*key, *(f"{side}_{name}" for name in rolling_counts))
        for side, key in join_keys.items()
    )
    if accounts is not None:
        senders = with_sender_type(senders, accounts)
    return skew_aware_join_all(
        dated_transfers, zip((senders, recipients), join_keys.values()), "left"
    )


def _fit_pipeline(
    training_df: DataFrame, label: Column, classes: int, penalty: float = 0.001
) -> PipelineModel:
    """Fit a logistic regression pipeline on all columns except the context columns.

    One row with null features per class acts as a uniform prior, so fitting succeeds even when
    the training data is empty or missing a class.
    """
    feature_cols = [
        name for name in training_df.columns if name not in _CONTEXT_COLUMNS
    ]
    prior_df = training_df.sparkSession.range(classes, numPartitions=1).toDF("label")
    stages = [
        FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(regParam=penalty, maxIter=_MAX_ITERATIONS, tol=1e-4),
    ]
    labelled_df = training_df.select(*feature_cols, label.cast("bigint").alias("label"))
    return Pipeline(stages=stages).fit(union_all([labelled_df, prior_df]))
