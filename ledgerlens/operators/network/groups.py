"""Cluster accounts into laundering rings, circular flow groups and communities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    max_by,
    when,
    xxhash64,
)

from ledgerlens.functions.clock import week_start
from ledgerlens.functions.labels import is_illicit
from ledgerlens.functions.transfers import is_between_accounts
from ledgerlens.operators.flows import ACCOUNT_PAIR, get_movements
from ledgerlens.plans import components
from ledgerlens.plans.frames import make_struct
from ledgerlens.plans.scratch import ScratchTable, discarding_intermediates, materialize
from ledgerlens.plans.skew import skew_aware_join_all, with_group_totals


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("a"),
        greatest(left_col, right_col).alias("b"),
    ]


def find_laundering_rings(transfers: DataFrame) -> DataFrame:
    """Find the connected components of the illicit transfer graph, ignoring direction and time."""
    illicit_transfers = transfers.filter(is_illicit() & is_between_accounts())
    edges = materialize(
        illicit_transfers.groupBy(*_canonical_pair(*ACCOUNT_PAIR)).count()
    )
    # Attribute each edge to only one endpoint so that it is counted once per ring.
    transfer_counts = edges.groupBy(col("a").alias("vertex")).agg(
        F.sum("count").alias("transfers")
    )
    members = materialize(
        components.connected_components(edges).join(transfer_counts, "vertex", "left")
    )
    aggregates = {
        "ring_id": F.min("vertex"),
        "ring_accounts": count("*"),
        "ring_transfers": F.sum("transfers"),
    }
    rings = with_group_totals(members, ["component"], **aggregates)
    return rings.select(col("vertex").alias("account_id"), *aggregates)


def find_circular_flow_groups(transfers: DataFrame) -> DataFrame:
    """Find the strongly connected components of two or more accounts in each calendar week."""
    edges = (
        get_movements(transfers)
        .select(week_start("txn_time"), *ACCOUNT_PAIR)
        .distinct()
    )
    members = materialize(
        components.strongly_connected_components(edges.toDF("scope", "a", "b"))
    )
    aggregates = {"group_id": F.min("vertex"), "group_size": count("*")}
    return (
        with_group_totals(members, ["scope", "component"], **aggregates)
        .filter(col("group_size") > 1)
        .select(
            col("scope").alias("week_start"),
            col("vertex").alias("account_id"),
            *aggregates,
        )
    )


def detect_communities(transfers: DataFrame, min_gain: float = 0.0) -> DataFrame:
    """Cluster accounts into communities by greedy modularity maximization.

    Every account starts in its own community. In each iteration, every community selects the
    neighbour with the highest modularity gain, and all selected merges are applied at once, as in
    affinity clustering (Bateni et al., 2017). An iteration that does not improve modularity is
    discarded, and the loop stops once the gain is at most `min_gain`.
    """
    transfers_by_pair = transfers.filter(is_between_accounts()).groupBy(
        *_canonical_pair(*ACCOUNT_PAIR)
    )
    edges = ScratchTable(
        transfers_by_pair.agg(
            count("*").alias("weight"), F.max(is_illicit()).alias("is_illicit")
        )
    )
    members = ScratchTable(
        components.symmetrize_edges(edges.rows)
        .groupBy(col("a").alias("account_id"))
        .agg(F.max("is_illicit").alias("is_implicated"))
        .withColumn("community", col("account_id"))
    )
    graph = _CommunityGraph(edges)
    while graph.total_volume:
        with discarding_intermediates() as keep:
            merge_labels = components.connected_components(graph.best_mergers())
            contracted_graph = graph.contracted(merge_labels)
            gain = contracted_graph.modularity - graph.modularity
            if gain <= 0:
                break
            new_members = ScratchTable(
                components.relabel(members.rows, merge_labels, "community")
            )
            for old_table, new_table in zip(
                (members, *graph.tables), (new_members, *contracted_graph.tables)
            ):
                old_table.discard()
                keep(new_table)
        members, graph = new_members, contracted_graph
        if gain <= min_gain:
            break
    aggregates = {
        "community_id": F.min("account_id"),
        "community_size": count("*"),
        "implicated_accounts": count_if("is_implicated"),
    }
    communities = with_group_totals(members.rows, ["community"], **aggregates)
    return communities.select("account_id", *aggregates)


class _CommunityGraph:
    """Graph of communities with edges (`a`, `b`) weighted by transfer count, including self-loops."""

    def __init__(self, edges: ScratchTable) -> None:
        self._ties = edges.rows.select("a", "b", "weight")
        internal_weight = when(col("a") == col("b"), col("weight")).otherwise(0)
        volumes = ScratchTable(
            components.symmetrize_edges(self._ties)
            .groupBy("a")
            .agg(
                F.sum("weight").cast("double").alias("volume"),
                F.sum(internal_weight).alias("inner"),
            ),
            total=F.sum("volume"),
            modularity=F.sum("inner") / F.sum("volume")
            - F.sum(col("volume") ** 2) / F.sum("volume") ** 2,
        )
        self.tables = edges, volumes
        self._volumes = volumes.rows.drop("inner")
        self.total_volume = volumes.metrics["total"]
        self.modularity = volumes.metrics["modularity"]

    def best_mergers(self) -> DataFrame:
        """Return, for each community `a`, the neighbour `b` with the highest positive modularity gain."""
        volume_lookups = [
            (self._volumes.toDF(side, f"{side}_volume"), [side]) for side in "ab"
        ]
        gain = col("weight") - col("a_volume") * col("b_volume") / self.total_volume
        # Break ties by hash; breaking them by id would collapse a uniform chain into one community.
        rank_key = make_struct(gain=gain, lot=xxhash64("a", "b"))
        improving_edges = skew_aware_join_all(
            self._ties.filter("a <> b"), volume_lookups
        ).filter(gain > 0)
        candidates = components.symmetrize_edges(
            improving_edges.select("a", "b", rank_key.alias("merit"))
        )
        return materialize(candidates.groupBy("a").agg(max_by("b", "merit").alias("b")))

    def contracted(self, labels: DataFrame) -> _CommunityGraph:
        """Return a new graph with communities that share a label merged into one vertex."""
        relabelled = components.relabel(self._ties, labels, "a", "b")
        merged_edges = relabelled.groupBy(*_canonical_pair("a", "b")).agg(
            F.sum("weight").alias("weight")
        )
        return _CommunityGraph(ScratchTable(merged_edges))
