"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule sets an upper bound on one signal. A stratum's cutoffs are the rules' nominal limits
scaled by a single tolerance, selected with Learn then Test (Angelopoulos et al., 2021). For each
tolerance on a grid, an exact binomial test checks whether the combined rules reject more than
`max_false_rate` of the stratum's good documents. The tests run in a fixed sequence from lenient to
strict, with a Bonferroni correction across strata, so with probability `confidence` the bound holds
for every certified tolerance in every stratum. The certified tolerance with the fewest
misclassified labelled documents is selected.

The rules are fixed in advance, so all labelled documents serve as the holdout set. The module uses
only the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerlens.llm.corpus import (
    WORD_CHARACTER,
    index_range,
    let,
    deduplicate_by_id,
    store,
    text_or_empty,
    extract_words,
)
from ledgerlens.plans.skew import skew_aware_join

# Each rule's signal, as a (numerator, denominator) pair of count columns.
SIGNALS = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
}
NOMINAL_LIMITS = {
    "symbols": 0.1,
    "capitals": 0.2,
    "long_words": 10.0,
    "repeated_lines": 0.3,
    "repeated_phrases": 0.2,
}

# Grid step s corresponds to the tolerance 2 ** (s / 8), ranging from 0.25 to 64.
_STEPS_PER_DOUBLING = 8
_STRICTEST_STEP, _MILDEST_STEP = -16, 48


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the two fixed base rules, the calibrated rules and the false rejection bound."""

    min_words: int = 50
    max_repeat_percent: int = 50
    limits: Mapping[str, float] = field(default_factory=NOMINAL_LIMITS.copy)
    max_false_rate: float = 0.05
    confidence: float = 0.9


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return each document's counts, `base_failed`, stratum `tolerance`, `failed_rules` and `kept`.

    `labels` has `doc_id` and `quality`, where 1 means good. Null labels are ignored, and
    conflicting labels resolve to good. Null is treated as its own stratum. If a stratum has too few
    labels to certify any cutoff, its tolerance is null and only the base rules apply. A signal
    equal to its cutoff passes.
    """
    metrics_df = store(compute_metrics(docs, stratum, policy)).rows
    tolerances = store(calibrate(metrics_df, labels, policy)).rows
    join_key = struct("stratum").alias("key")
    joined = skew_aware_join(
        metrics_df.select("*", join_key),
        tolerances.select(join_key, "step"),
        ["key"],
        "left",
    )
    failed_rules = [
        when(step > col("step"), name)
        for name, step in _min_passing_steps(policy).items()
    ]
    return joined.select(
        *metrics_df.columns,
        _step_to_tolerance(col("step")).alias("tolerance"),
        array_compact(array(*failed_rules)).alias("failed_rules"),
    ).withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def compute_metrics(
    docs: DataFrame, stratum: str, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute the counts used by the rules and `base_failed`. Empty texts have zero counts."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))

    def build_counts(words: Column, lines: Column) -> Column:
        counts_by_name = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts_by_name.items())
        )

    counts = let(
        extract_words(text),
        lambda words: let(lines, lambda lines: build_counts(words, lines)),
    )
    too_short = col("n_words") < policy.min_words
    too_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    text_hash = xxhash64(text).alias("text_hash")
    return (
        deduplicate_by_id(
            docs.select("doc_id", "text", col(stratum).alias("stratum")), "stratum"
        )
        .select("doc_id", "stratum", text_hash, inline(array(counts)))
        .withColumn("base_failed", too_short | too_repetitive)
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting by hash to make duplicates adjacent."""

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def count_covered_words(trigrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            current = trigrams[index]
            following = trigrams[index + 1]
            same_words = array(*trigram_at(current["at"])) == array(
                *trigram_at(following["at"])
            )
            return (current["hash"] == following["hash"]) & same_words

        def word_positions(index: Column) -> Column:
            starts = trigrams[index]["at"], trigrams[index + 1]["at"]
            return array(*(start + offset for start in starts for offset in range(3)))

        duplicate_indices = F.filter(index_range(size(trigrams) - 1), equals_next)
        return size(
            array_distinct(flatten(transform(duplicate_indices, word_positions)))
        )

    def hash_trigram(start: Column) -> Column:
        return struct(xxhash64(*trigram_at(start)).alias("hash"), start.alias("at"))

    return let(
        sort_array(transform(index_range(size(words) - 2), hash_trigram)),
        count_covered_words,
    )


def calibrate(
    metrics_df: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the selected tolerance and its test statistics for each stratum with a certified one.

    The guarantee applies to documents that pass the base rules. Duplicate texts count once because
    they are not independent trials. Ties are broken by taking the median tolerance.
    """
    valid_labels = labels.filter(col("quality").isNotNull()).select("doc_id", "quality")
    required_step = greatest(lit(_STRICTEST_STEP), *_min_passing_steps(policy).values())
    holdout = (
        metrics_df.filter(~col("base_failed"))
        .join(valid_labels, "doc_id")
        .groupBy("stratum", "text_hash", required_step.alias("needed"))
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    is_good = col("is_good")
    is_rejected = col("needed") > col("step")
    grid = explode(sequence(lit(_STRICTEST_STEP), lit(_MILDEST_STEP)))
    step_counts = store(
        holdout.withColumn("step", grid)
        .groupBy("stratum", "step")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        ),
        strata=count_if(col("step") == 0),
    )
    alpha = (1 - policy.confidence) / max(step_counts.metrics["strata"], 1)
    critical_counts = compute_critical_counts(
        step_counts.rows.select("n_good"), policy.max_false_rate, alpha
    )
    # Rejections are monotonic in strictness, so the passing tests form a prefix of the sequence.
    certified = step_counts.rows.join(critical_counts, "n_good").filter(
        "good_rejected <= allowed"
    )
    test_stats = struct("step", "n_good", "good_rejected", "allowed", "bad_kept")
    return (
        certified.groupBy("stratum", expr("good_rejected + bad_kept AS mistakes"))
        .agg(sort_array(collect_list(test_stats)).alias("ties"))
        .groupBy("stratum")
        .agg(min_by(expr("ties[size(ties) div 2]"), "mistakes").alias("chosen"))
        .select(
            "stratum",
            "chosen.*",
            _step_to_tolerance(col("chosen.step")).alias("tolerance"),
        )
    )


def compute_critical_counts(
    sample_sizes: DataFrame, rate: float, alpha: float
) -> DataFrame:
    """For each `n_good`, find the largest count `allowed` whose binomial CDF is at most `alpha`.

    Probabilities are computed from the ratios of consecutive terms. Terms more than 12 standard
    deviations plus 60 counts from the mean are skipped, as they are negligible in double precision.
    """
    n, k = col("n_good"), col("k")
    half_width = 12 * sqrt(n * rate * (1 - rate)) + 60
    min_k = greatest(floor(n * rate - half_width), lit(0))
    max_k = least(ceil(n * rate + half_width), n)
    log_ratio = when(k > min_k, log((n - k + 1) / k * (rate / (1 - rate)))).otherwise(
        0.0
    )
    full_window = Window.partitionBy("n_good")
    running_window = full_window.orderBy("k")
    return (
        sample_sizes.distinct()
        .withColumn("k", explode(sequence(min_k, max_k)))
        .withColumn("log_term", F.sum(log_ratio).over(running_window))
        .withColumn("term", exp(col("log_term") - F.max("log_term").over(full_window)))
        .withColumn(
            "tail", F.sum("term").over(running_window) / F.sum("term").over(full_window)
        )
        .filter(col("tail") <= alpha)
        .groupBy("n_good")
        .agg(F.max("k").alias("allowed"))
    )


def _min_passing_steps(policy: QualityPolicy) -> dict[str, Column]:
    """Return the strictest grid step a document passes for each rule, or null if it passes all."""
    steps = {}
    for name, limit in policy.limits.items():
        signal = try_divide(*SIGNALS[name])
        steps[name] = when(signal > 0, ceil(_STEPS_PER_DOUBLING * log2(signal / limit)))
    return steps


def _step_to_tolerance(step: Column) -> Column:
    return F.pow(2.0, step / _STEPS_PER_DOUBLING)
