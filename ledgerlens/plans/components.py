"""Connected and strongly connected components for edge lists with columns `a` and `b`.

Each component is labelled with an arbitrary member vertex, or with that vertex's numeric ID.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    when,
    xxhash64,
)

from ledgerlens.plans import graph_tasks
from ledgerlens.plans.frames import explode_structs, make_struct, union_all
from ledgerlens.plans.scratch import (
    ScratchTable,
    discarding_intermediates,
    materialize,
    read_scratch_tables,
    prune_iteratively,
)
from ledgerlens.plans.sizing import get_max_group_rows
from ledgerlens.plans.skew import skew_aware_join, skew_aware_join_all, repeated_lookup

# An edge is only two IDs, so a task can hold several times as many edges as regular rows.
_EDGES_PER_ROW = 4

# `monotonically_increasing_id` uses 33 bits for the row and, after a shuffle, up to 24 for the
# partition ID.
_SERIAL_BITS = 57


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    other_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.select(
        explode_structs(make_struct(a="a", b="b"), make_struct(a="b", b="a")),
        *other_cols,
    )


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace each vertex in `columns` with its `component` from `labels`, if it has one."""
    lookups = [(labels.toDF(column, f"_{column}"), [column]) for column in columns]
    replacements = {column: coalesce(f"_{column}", column) for column in columns}
    return (
        skew_aware_join_all(df, lookups, "left")
        .withColumns(replacements)
        .select(*df.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `vertex`, treating edges as undirected.

    In each iteration, tasks compute the components of their local edges and the graph is
    contracted. Vertices get new random priorities each time, so even a long chain converges in a
    logarithmic number of iterations (Boegeholz, Brand and Todor, 2020). The rebalance hint splits
    the edges of high-degree vertices across tasks.
    """
    vertex_type = edges.schema["a"].dataType.simpleString()
    max_edges = _EDGES_PER_ROW * get_max_group_rows(edges.sparkSession)
    edges = edges.select("a", "b")
    labels = None
    stale_tables = []
    for seed in count():
        leaders = ScratchTable(
            symmetrize_edges(edges)
            .hint("rebalance", "a")
            .withColumns(
                {
                    f"{endpoint}_priority": xxhash64(lit(str(seed)), endpoint)
                    for endpoint in "ab"
                }
            )
            .mapInArrow(
                partial(graph_tasks.elect_leaders, max_edges=max_edges),
                f"vertex {vertex_type}, leader {vertex_type}, priority bigint",
            )
            .groupBy("vertex")
            .agg(min_by("leader", "priority").alias("component"))
        )
        remaining_edges = ScratchTable(
            relabel(edges, leaders.rows, "a", "b").filter("a <> b").distinct()
        )
        if labels:
            stale_tables += [labels, leaders]
        labels = (
            ScratchTable(relabel(labels.rows, leaders.rows, "component"))
            if labels
            else leaders
        )
        for table in stale_tables:
            table.discard()
        if not remaining_edges.count:
            return labels.rows
        edges = remaining_edges.rows
        stale_tables = [remaining_edges]


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected `component` of each vertex, computed separately per `scope`.

    Vertices that are not on a cycle are either singleton components or omitted.

    Each iteration trims vertices with no incoming or no outgoing edge, then colours the others by
    their minimum ancestor and minimum descendant under a random ordering (Slota, Rajamanickam and
    Madduri, 2014). If the two are the same vertex, it becomes the component label. Unresolved
    vertices can share a component only if both values match, so only edges between vertices of the
    same colour go into the next iteration.

    Vertices get numeric IDs after the initial trim, so the iterations shuffle only numbers.
    """
    all_edges = ScratchTable(edges.select("scope", "a", "b"))
    trimmed_edges = _trim_edges(all_edges.rows, "scope")
    vertex_ids = _assign_vertex_ids(trimmed_edges.rows)
    lookups = [
        (vertex_ids.toDF("scope", endpoint, f"{endpoint}_number"), ["scope", endpoint])
        for endpoint in "ab"
    ]
    remaining_edges = ScratchTable(
        skew_aware_join_all(trimmed_edges.rows, lookups)
        .select("a_number", "b_number")
        .toDF("a", "b")
    )
    all_edges.discard()
    trimmed_edges.discard()

    resolved_tables = []
    is_resolved = col("ancestor") == col("descendant")
    while remaining_edges.count or not resolved_tables:
        with discarding_intermediates() as keep:
            reachable_df = _find_min_reachable(remaining_edges.rows)
            resolved_tables.append(
                keep(
                    ScratchTable(
                        reachable_df.filter(is_resolved).select("vertex", "ancestor")
                    )
                )
            )
            colour = xxhash64("ancestor", "descendant")
            colours_df = reachable_df.filter(~is_resolved).select("vertex", colour)
            unresolved_edges = materialize(
                _filter_intra_component_edges(remaining_edges.rows, colours_df)
            )
            remaining_edges.discard()
            remaining_edges = keep(_trim_edges(unresolved_edges))
    return vertex_ids.join(
        read_scratch_tables(resolved_tables).toDF("number", "component"), "number"
    ).drop("number")


def _trim_edges(edges: DataFrame, *scope: str) -> ScratchTable:
    """Repeatedly drop edges with no predecessor or no successor, until a pass removes few edges."""

    def filter_adjacent(endpoint: str, opposite: str, df: DataFrame) -> DataFrame:
        vertices_df = df.select(*scope, col(opposite).alias(endpoint)).distinct()
        return skew_aware_join(df, vertices_df, [*scope, endpoint], "left_semi").select(
            *df.columns
        )

    return prune_iteratively(
        edges, partial(filter_adjacent, "a", "b"), partial(filter_adjacent, "b", "a")
    )


def _assign_vertex_ids(edges: DataFrame) -> DataFrame:
    """Assign a unique `number` to each (`scope`, `vertex`): high degree first, otherwise random.

    A high-degree vertex is a few hops from the rest of its component, which is usually the
    largest, so giving it a low ID speeds up convergence.
    """
    degree_offset = shiftleft(floor(log2("count")), _SERIAL_BITS)
    return materialize(
        edges.select("scope", explode(array("a", "b")).alias("vertex"))
        .groupBy("scope", "vertex")
        .count()
        .sortWithinPartitions(xxhash64("scope", "vertex"))
        .select(
            "scope",
            "vertex",
            (monotonically_increasing_id() - degree_offset).alias("number"),
        )
    )


def _filter_intra_component_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep edges whose endpoints have the same label in `labels`, a (vertex, label) table."""
    lookups = [
        (labels.toDF(endpoint, f"{endpoint}_piece"), [endpoint]) for endpoint in "ab"
    ]
    return (
        skew_aware_join_all(edges, lookups)
        .filter("a_piece = b_piece")
        .select(*edges.columns)
    )


def _find_min_reachable(edges: DataFrame) -> DataFrame:
    """Return each vertex's minimum `ancestor` and `descendant`, including the vertex itself."""
    node_keys = ["backward", "vertex"]

    def make_arc(backward: bool, vertex: str, successor: str) -> Column:
        return make_struct(backward=lit(backward), vertex=vertex, successor=successor)

    arcs = edges.select(
        explode_structs(make_arc(False, "a", "b"), make_arc(True, "b", "a"))
    )
    state = ScratchTable(
        edges.select(explode(array("a", "b")).alias("vertex"))
        .distinct()
        .withColumn("backward", explode(array(lit(False), lit(True))))
        .select(*node_keys, col("vertex").alias("label"), lit(True).alias("changed")),
        changed=count_if("changed"),
    )
    with repeated_lookup(arcs, node_keys) as join_arcs:
        while state.metrics["changed"]:
            labels, frontier = state.rows.drop("changed"), state.rows.filter("changed")
            propagated_df = join_arcs(frontier).select("backward", "successor", "label")
            # Pointer jumping: reachability is transitive, so a vertex can take its label's label.
            # This shortens long paths geometrically.
            pointers_df = labels.filter("label < vertex").toDF(
                "backward", "asker", "vertex"
            )
            shortcuts_df = skew_aware_join(pointers_df, labels, node_keys).filter(
                "label < vertex"
            )
            candidates_df = propagated_df.union(
                shortcuts_df.select("backward", "asker", "label")
            )
            updated_df = (
                union_all(
                    [
                        labels.withColumn("old", col("label")),
                        candidates_df.toDF(*node_keys, "label"),
                    ]
                )
                .groupBy(*node_keys)
                .agg(
                    F.min("label").alias("label"),
                    expr("min(label) < min(old) AS changed"),
                )
            )
            previous, state = state, ScratchTable(
                updated_df, changed=count_if("changed")
            )
            previous.discard()
    label = col("label")
    backward = col("backward")
    return materialize(
        state.rows.groupBy("vertex").agg(
            F.max(when(~backward, label)).alias("ancestor"),
            F.max(when(backward, label)).alias("descendant"),
        )
    )
