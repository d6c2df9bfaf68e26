"""Score each account's exposure using personalized PageRank seeded from implicated accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from ledgerlens.functions.labels import is_illicit
from ledgerlens.functions.transfers import is_between_accounts
from ledgerlens.operators.flows import explode_legs
from ledgerlens.plans.frames import explode_structs, make_struct, union_all
from ledgerlens.plans.scratch import ScratchTable, materialize
from ledgerlens.plans.skew import skew_aware_join_all, repeated_lookup

_STEPS_PER_CHECKPOINT = 5

# Virtual node that pools the restart mass before it is redistributed to the implicated accounts.
# Account node ids are non-negative.
_POOL_NODE_ID = -1


def compute_illicit_exposure(
    transfers: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run personalized PageRank for exactly `num_iterations` iterations.

    A total score of 1 starts evenly split among the implicated accounts. In each iteration, an
    account passes a `damping` fraction of its score to its recipients, weighted by transfer count.
    The remainder, or the whole score if it sends nothing, restarts at the implicated accounts.
    """
    edges = materialize(
        transfers.filter(is_between_accounts())
        .groupBy("source_account", "dest_account")
        .agg(count("*").alias("count"), F.max(is_illicit()).alias("is_illicit"))
    )
    accounts = ScratchTable(
        explode_legs(edges)
        .groupBy("account_id")
        .agg(
            F.max("is_illicit").alias("is_implicated"),
            F.sum(when(col("is_sent"), col("count"))).alias("sent"),
        )
        .withColumn("node", monotonically_increasing_id()),
        implicated=count_if("is_implicated"),
    )
    output_cols = ["account_id", "is_implicated"]
    if not accounts.metrics["implicated"]:
        return accounts.rows.select(*output_cols, lit(0.0).alias("exposure"))

    # All mass starts on the pool node, so one extra iteration is needed to get the initial scores.
    pool_node = transfers.sparkSession.range(_POOL_NODE_ID, 0, numPartitions=1).toDF(
        "node"
    )
    scores = pool_node.withColumn("score", lit(1.0))
    checkpoint = None
    with repeated_lookup(
        _build_transitions(edges, accounts, damping), ["node"]
    ) as join_transitions:
        for iteration in range(num_iterations + 1):
            contributions = join_transitions(scores.hint("shuffle_hash"))
            new_score = F.sum(col("score") * col("share"))
            scores = contributions.groupBy(col("target").alias("node")).agg(
                new_score.alias("score")
            )
            if iteration == num_iterations or (
                iteration and iteration % _STEPS_PER_CHECKPOINT == 0
            ):
                previous_checkpoint, checkpoint = checkpoint, ScratchTable(scores)
                scores = checkpoint.rows
                if previous_checkpoint:
                    previous_checkpoint.discard()
    exposure = coalesce("score", lit(0.0)).alias("exposure")
    return accounts.rows.join(scores, "node", "left").select(*output_cols, exposure)


def _build_transitions(
    edges: DataFrame, accounts: ScratchTable, damping: float
) -> DataFrame:
    """Build the transition matrix: the `share` of its score each `node` passes to each `target`.

    Each contribution to an account also credits the pool node with that account's restart mass.
    This makes an iteration a single join and sum, with no global total to compute and redistribute.
    """
    restart_prob = (
        when(col("sent").isNull(), 1.0).otherwise(1 - damping).alias("gives_back")
    )
    target_cols = [col("node").alias("target"), restart_prob]
    senders = accounts.rows.select(
        col("account_id").alias("source_account"), "node", "sent"
    )
    recipients = accounts.rows.select(
        col("account_id").alias("dest_account"), *target_cols
    )
    lookups = [(senders, ["source_account"]), (recipients, ["dest_account"])]
    account_transitions = skew_aware_join_all(edges, lookups).withColumn(
        "share", damping * col("count") / col("sent")
    )
    restart_transitions = (
        accounts.rows.filter("is_implicated")
        .select(target_cols)
        .withColumns(
            {
                "node": lit(_POOL_NODE_ID),
                "share": lit(1 / accounts.metrics["implicated"]),
            }
        )
    )
    targets = explode_structs(
        make_struct(target="target", share="share"),
        make_struct(target=lit(_POOL_NODE_ID), share=col("share") * col("gives_back")),
    )
    transitions = union_all([account_transitions, restart_transitions]).select(
        "node", targets
    )
    return materialize(
        transitions.groupBy("node", "target").agg(F.sum("share").alias("share"))
    )
