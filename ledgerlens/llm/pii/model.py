"""Gradient-boosted trees over candidate spans, with a calibrated threshold for each PII kind."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from ledgerlens.llm.corpus import assign_fold, deduplicate_by_id, store
from ledgerlens.llm.pii.candidates import generate_candidates
from ledgerlens.llm.pii.examples import generate_synthetic_examples

_THRESHOLD_STEPS = 200
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble compiled to SQL over `features`, with a probability threshold per kind."""

    margin_sql: str
    thresholds: Mapping[str, float]

    def probability(self) -> Column:
        return 1 / (1 + exp(-2 * expr(self.margin_sql)))

    def threshold(self) -> Column:
        """Return the threshold for a row's `kind`. A kind without one is never selected."""
        branches = [
            when(col("kind") == kind, threshold)
            for kind, threshold in self.thresholds.items()
        ]
        return coalesce(*branches, lit(float("inf")))


def train(
    annotated: DataFrame,
    precision: float = 0.97,
    trees: int = 10,
    depth: int = 6,
    max_candidates: int = 200_000,
) -> SpanModel:
    """Train a model on texts annotated with `spans` of (`kind`, `start`, `end`).

    At most `max_candidates` candidates are sampled. A third of the texts is held out to calibrate
    the thresholds: each kind gets the one with the best F1 among those that reach `precision`. If
    there are no training candidates, the model selects nothing.
    """
    annotated = deduplicate_by_id(annotated, "spans")
    span_keys = ["doc_id", "kind", "start", "end"]
    ground_truth = (
        annotated.select("doc_id", inline("spans")).select(*span_keys).distinct()
    )
    is_held_out = assign_fold(3) == 0
    examples = store(
        generate_candidates(annotated)
        .filter(~col("is_certain"))
        .join(ground_truth.withColumn("label", lit(1)), span_keys, "left")
        .fillna({"label": 0})
        .orderBy(xxhash64(*span_keys), "features")
        .limit(max_candidates),
        fitted=count_if(~is_held_out),
    )
    if not examples.metrics["fitted"]:
        return SpanModel("0D", {})
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.5, maxBins=64, seed=0
    )
    train_df = examples.rows.filter(~is_held_out).withColumn(
        "features", array_to_vector("features")
    )
    uncalibrated = SpanModel(_ensemble_to_sql(classifier.fit(train_df)), {})
    scored = examples.rows.filter(is_held_out).withColumn(
        "probability", uncalibrated.probability()
    )
    thresholds = _calibrate_thresholds(scored, precision)
    examples.discard()
    return SpanModel(uncalibrated.margin_sql, thresholds)


@cache
def default_model(spark: SparkSession) -> SpanModel:
    """Train on the synthetic examples. The model is corpus-independent, so cached per session."""
    return train(generate_synthetic_examples(spark))


def _ensemble_to_sql(ensemble: GBTClassificationModel) -> str:
    def subtree_to_sql(lines: Iterator[str]) -> str:
        line = next(lines)
        if not (split := _TREE_SPLIT_PATTERN.search(line)):
            return f"{float(line.partition('Predict:')[2])!r}D"
        left = subtree_to_sql(lines)
        _ = next(lines)
        right = subtree_to_sql(lines)
        return f"if(features[{split[1]}] <= {split[2]}D, {left}, {right})"

    return " + ".join(
        f"{weight!r}D * {subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(ensemble.trees, ensemble.treeWeights)
    )


def _calibrate_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Select each kind's best-F1 threshold that reaches `precision`, breaking ties towards 0.5."""
    step = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    is_positive = col("label") == 1
    is_selected = col("probability") >= col("threshold")
    true_positives = count_if(is_positive & is_selected)
    n_selected = count_if(is_selected)
    f1 = try_divide(2 * true_positives, n_selected + count_if(is_positive))
    distance = F.abs(col("threshold") - 0.5)
    rank_window = Window.partitionBy("kind").orderBy(desc("f1"), distance, "threshold")
    best_thresholds = (
        scored.withColumn("step", step)
        .withColumn("threshold", col("step") / _THRESHOLD_STEPS)
        .groupBy("kind", "threshold")
        .agg(try_divide(true_positives, n_selected).alias("precision"), f1.alias("f1"))
        .filter(col("precision") >= precision)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
    )
    return {row.kind: row.threshold for row in best_thresholds.collect()}
