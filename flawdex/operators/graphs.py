"""Graph algorithms implemented as iterative joins.

Both algorithms need a number of iterations logarithmic in the longest path. Each iteration is
materialized to shared storage, so losing an executor costs at most one iteration. Results are
staged as tables because a checkpoint would inherit the planner's size estimate: self-joins square
that estimate, and after ten iterations the planner spends minutes on the arithmetic alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flawdex.operators.ordering import group_by_text
from flawdex.operators.skew import HotKeys, find_hot_keys, salted_join
from flawdex.sources.workspace import checkpoint, staging

MAX_BROADCAST_EDGES = 50_000

_EDGE_DIRECTIONS = (("one", "other"), ("other", "one"))
_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the edge list (``one``, ``other``).

    Each iteration contracts the graph by merging neighbouring nodes under one label, until no
    edges remain. The final labels are then propagated back through the earlier iterations.
    """
    with staging(edges.sparkSession) as stage:
        iterations = []
        edges = stage(edges)
        while (edge_count := edges.count()) or not iterations:
            neighbours = _symmetrize_edges(edges)
            hot_nodes = find_hot_keys(neighbours, "node", row_count=edge_count)
            labels = stage(
                _merge_neighbours(
                    neighbours, hot_nodes, edge_count, seed=len(iterations)
                )
            )
            hot_labels = find_hot_keys(labels, "label", row_count=edge_count)
            labels = _disable_broadcast_if_large(labels, edge_count)
            iterations.append((labels, hot_labels))
            edges = stage(_relabel_edges(edges, labels, hot_nodes))

        components = iterations.pop()[0].withColumnRenamed("label", "component")
        for labels, hot_labels in reversed(iterations):
            label_components = components.withColumnRenamed("node", "label")
            joined = salted_join(
                labels,
                label_components,
                ["label"],
                spread_by="node",
                how="left",
                hot=hot_labels,
            )
            components = joined.select(
                "node", coalesce("component", "label").alias("component")
            )
        return checkpoint(components)


def find_roots(parent_edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``parent`` pointer to its ``root``, counting ``hops``.

    Both are null for a node that is in a cycle or leads into one. Each iteration of pointer jumping
    multiplies the distance covered by unresolved nodes. The unresolved node nearest a root always
    resolves, so if an iteration resolves no nodes, the remaining ones have no root.
    """
    state = parent_edges.select(
        "node",
        "parent",
        col("parent").alias("reached"),
        lit(1).cast("bigint").alias("hops"),
        lit(True).alias("is_open"),
    )
    with staging(parent_edges.sparkSession) as stage:
        state, previous_count = stage(state), None
        while (unresolved_count := state.filter("is_open").count()) not in (
            0,
            previous_count,
        ):
            state, previous_count = (
                stage(_jump_pointers(state, unresolved_count)),
                unresolved_count,
            )
        root = when(~col("is_open"), col("reached"))
        hops = when(~col("is_open"), col("hops"))
        return checkpoint(
            state.select("node", "parent", root.alias("root"), hops.alias("hops"))
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in _EDGE_DIRECTIONS
    )
    return edges.select(inline(array(*directed_edges))).filter(isnotnull("node"))


def _disable_broadcast_if_large(df: DataFrame, edge_count: int) -> DataFrame:
    """Hint a sort-merge join for large graphs so that neither side is broadcast.

    The planner uses the on-disk size of the edges, but the driver needs over ten times that.
    """
    return df.hint("merge") if edge_count > MAX_BROADCAST_EDGES else df


def _merge_neighbours(
    neighbours: DataFrame, hot_nodes: HotKeys, edge_count: int, seed: int
) -> DataFrame:
    """Label each node with its min-hash neighbour or that neighbour's own, whichever hashes lower.

    Two nodes that select each other get the same label, so every component shrinks. A star graph
    contracts in one iteration, and a path by a constant factor regardless of node id order.
    """
    hashed_neighbour = struct(
        xxhash64("neighbour", lit(seed)), col("neighbour").alias("node")
    )
    min_neighbours = (
        group_by_text(neighbours, "node")
        .agg(F.min(hashed_neighbour).alias("pick"))
        .select("node", "pick")
    )
    second_hops = min_neighbours.select(
        col("node").alias("picked"), col("pick").alias("second_pick")
    )
    first_hops = _disable_broadcast_if_large(min_neighbours, edge_count).withColumn(
        "picked", col("pick.node")
    )
    joined = salted_join(
        first_hops, second_hops, ["picked"], spread_by="node", hot=hot_nodes
    )
    return joined.select("node", least("pick", "second_pick")["node"].alias("label"))


def _relabel_edges(
    edges: DataFrame, labels: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    for src, dst in _EDGE_DIRECTIONS:
        src_labels = labels.withColumnRenamed("node", src)
        joined = salted_join(edges, src_labels, [src], spread_by=dst, hot=hot_nodes)
        edges = joined.withColumnRenamed("label", f"{src}_label")
    label_columns = ("one_label", "other_label")
    return (
        edges.filter(col("one_label") != col("other_label"))
        .select(
            least(*label_columns).alias("one"), greatest(*label_columns).alias("other")
        )
        .distinct()
    )


def _jump_pointers(state: DataFrame, unresolved_count: int) -> DataFrame:
    """Replace each unresolved node's pointer with its target's, `_JUMPS_PER_PASS` times."""
    pointer_lookup = state.select(
        col("node").alias("reached"),
        struct("reached", "hops", "is_open").alias("onward"),
    )
    active_nodes = state.filter("is_open")
    for _ in range(_JUMPS_PER_PASS):
        hot_targets = find_hot_keys(active_nodes, "reached", row_count=unresolved_count)
        joined = salted_join(
            active_nodes,
            pointer_lookup,
            ["reached"],
            spread_by="node",
            how="left",
            hot=hot_targets,
        )
        active_nodes = joined.select(
            "node",
            "parent",
            coalesce("onward.reached", "reached").alias("reached"),
            (col("hops") + zeroifnull("onward.hops")).alias("hops"),
            coalesce("onward.is_open", lit(False)).alias("is_open"),
        )
    return active_nodes.unionByName(state.filter(~col("is_open")))
