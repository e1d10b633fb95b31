"""PageRank and connected components for an undirected graph, given as an ``a, b`` edge list."""

import math
from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pressgauge.operators.reshape import to_struct_array
from pressgauge.operators.sizing import broadcast_if_small, broadcast_stored_if_small
from pressgauge.session import Checkpoint, ScratchTable, stage

# A node with more neighbours than this is a hub, whose adjacency list is sharded across rows and tasks.
NEIGHBOURS_PER_ROW = 50_000

_STEPS_PER_CHECKPOINT = 7
_MAX_CHECKPOINTS = 100


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each ``a, b`` edge into two ``node, neighbour`` rows, one per direction."""
    a, b = F.col("a"), F.col("b")
    directed_edges = to_struct_array(
        [{"node": a, "neighbour": b}, {"node": b, "neighbour": a}]
    )
    return edges.select("*", inline(directed_edges)).drop("a", "b")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank as ``node, strength, score``. Requires a positive ``weight`` and no self-loops.

    A node's strength is the total weight of its edges. Scores average 1 and solve
    score(v) = 1 - damping + damping * sum over u of score(u) * weight(u, v) / strength(u).
    Iteration stops when the residuals guarantee that every score is within the relative ``tolerance``.
    """
    edge_table = ScratchTable(edges.select("a", "b", "weight"), "edges")
    num_shards = ceil(F.count("*") / NEIGHBOURS_PER_ROW).cast("int").alias("shards")
    checkpoint = Checkpoint(
        symmetrize_edges(edge_table.rows)
        .groupBy("node")
        .agg(F.sum("weight").alias("strength"), num_shards)
    )
    links = Checkpoint(_build_adjacency_lists(edge_table.rows, checkpoint.rows))
    edge_table.remove()

    state = checkpoint.rows.withColumns({"score": lit(1.0), "previous": lit(1.0)})
    momentum_schedule = _chebyshev_weights(damping)
    convergence_rate = damping / (1 + math.sqrt(1 - damping * damping))
    error = 2 / (1 - damping)
    for _ in range(_MAX_CHECKPOINTS):
        remaining_steps = math.ceil(math.log(tolerance / error, convergence_rate))
        for momentum in islice(
            momentum_schedule, min(max(remaining_steps, 1), _STEPS_PER_CHECKPOINT)
        ):
            state = _run_pagerank_step(links.rows, state, damping, momentum)
        previous_checkpoint = checkpoint
        checkpoint = Checkpoint(state)
        previous_checkpoint.remove()
        state = checkpoint.rows
        error = _relative_error_bound(state, damping)
        if error <= tolerance:
            links.remove()
            return state.select("node", "strength", F.col("plain").alias("score"))
    raise ArithmeticError(f"scores did not reach a relative error of {tolerance}")


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect each node's ``links`` into one row, or into one row per ``shard`` for a hub."""
    # A zero-weight self-loop carries each node's own state through an iteration, so the state is read only once.
    self_loops = nodes.select(
        "node", F.col("node").alias("neighbour"), lit(0).alias("weight")
    )
    links = symmetrize_edges(edges).unionByName(self_loops)
    keys = [F.col("node")]
    hubs = nodes.filter("shards > 1").select("node", "shards")
    if not hubs.isEmpty():
        links = links.join(broadcast_if_small(hubs), "node", "left")
        keys.append(
            pmod(F.hash("neighbour"), coalesce("shards", lit(1))).alias("shard")
        )
    return links.groupBy(*keys).agg(
        collect_list(struct("neighbour", "weight")).alias("links")
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights for an iteration with real eigenvalues within ``spectral_radius`` of 0.

    This condition holds for an undirected graph. At a damping of 0.85 the error then shrinks by a factor of 0.56
    per step instead of 0.85 (Golub and Varga, 1961), which saves over two thirds of the shuffles.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius * spectral_radius * weight / 4)
        yield weight


def _run_pagerank_step(
    links: DataFrame, state: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """Compute the unaccelerated PageRank update as ``plain``, then extrapolate ``score`` from the previous iterate."""
    join_keys = ["node"]
    if "shard" in links.columns:
        join_keys.append("shard")
        state = state.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    update_expr = f"{1 - damping}D + {damping}D * sum(score * weight / strength)"
    return (
        links.join(state.hint("shuffle_hash"), join_keys)
        .selectExpr("*", "inline(links)")
        .groupBy(F.col("neighbour").alias("node"))
        .agg(
            expr("sum(weight) AS strength"),
            expr("max(shards) FILTER (WHERE weight = 0) AS shards"),
            expr("max(score) FILTER (WHERE weight = 0) AS previous"),
            expr(f"{update_expr} AS plain"),
            expr(
                f"{momentum}D * ({update_expr}) + {1 - momentum}D * max(previous) FILTER (WHERE weight = 0) AS score"
            ),
        )
    )


def _relative_error_bound(state: DataFrame, damping: float) -> float:
    """Bound the maximum relative error of ``plain`` using the residuals ``plain`` - ``previous``.

    The error is a non-negative linear map of the residuals, which maps 1 - damping to the true scores
    and (1 - damping) * strength to strength. So residuals within e * (1 - damping) * (1 + m * strength)
    imply an error within e * (score + m * strength), which is at most 2 * e * score when m is the minimum
    ratio of score to strength.
    """
    min_ratio = state.agg(F.min(F.col("plain") / F.col("strength"))).scalar()
    residual_scale = (1 - damping) * (1 + min_ratio * F.col("strength"))
    bounds = state.select(
        (2 * F.abs(F.col("plain") - F.col("previous")) / residual_scale).alias("bound")
    )
    return bounds.agg(F.max("bound")).first()[0] or 0.0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge. The component id is an arbitrary member's node id.

    Uses randomised contraction: each pass merges every node into a randomly ranked leader among itself and its
    neighbours, which shrinks the graph by a constant factor (Boegeholz, Brand and Todor, 2020). The number of
    passes is therefore logarithmic in a component's size, whereas for label propagation it equals the diameter.
    """
    leader_tables = []
    edge_table = ScratchTable(edges.select("a", "b"), "edges")
    for level in count():
        priorities = (
            struct(xxhash64(lit(level), col), F.col(col).alias("end"))
            for col in ("node", "neighbour")
        )
        leader = F.min(least(*priorities))["end"].alias("component")
        leader_tables.append(
            ScratchTable(
                symmetrize_edges(edge_table.rows).groupBy("node").agg(leader), "leaders"
            )
        )
        lookup = broadcast_stored_if_small(leader_tables[-1].rows)
        joined = edge_table.rows.join(lookup.toDF("a", "from"), "a").join(
            lookup.toDF("b", "to"), "b"
        )
        contracted = joined.select(
            least("from", "to").alias("a"), greatest("from", "to").alias("b")
        ).filter("a <> b")
        previous_table = edge_table
        edge_table = ScratchTable(contracted.distinct(), "edges")
        previous_table.remove()
        if edge_table.rows.isEmpty():
            break

    components = leader_tables[-1].rows
    for leaders in reversed(leader_tables[:-1]):
        resolved = leaders.rows.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    components = stage(components, "components")
    for table in (edge_table, *leader_tables):
        table.remove()
    return components
