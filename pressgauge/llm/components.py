"""Group linked near-duplicates into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from pressgauge.operators.graph import connected_components
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import distribute_package, stage

# Up to this many links (8 MB), union-find runs in one task. Above it, distributed contraction gives the same result.
LINKS_PER_TASK = 500_000


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing ``a[i]`` and ``b[i]``. ``roots`` maps each element to its set's smallest member."""
    roots = roots.copy()
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def propagate_component_min(
    nodes: DataFrame, links: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum over each node's connected component, as defined by the ``a, b`` links.

    ``nodes`` has one row per integer ``node`` and is read twice.
    """
    components = stage(_connected_components(stage(links, "links")), "components")
    component_mins = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min(column).alias("smallest"))
    )
    node_mins = components.join(broadcast_if_small(component_mins), "component").select(
        "node", "smallest"
    )
    return (
        nodes.join(node_mins, "node", "left")
        .withColumn(column, coalesce("smallest", column))
        .drop("smallest")
    )


def _connected_components(links: DataFrame) -> DataFrame:
    if links.count() > LINKS_PER_TASK:
        return connected_components(links)
    distribute_package(links.sparkSession)
    single_group = links.withColumn("graph", lit(True)).groupBy("graph")
    return single_group.applyInArrow(_local_components, "node long, component long")


def _local_components(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                union_sets(np.arange(len(nodes)), *np.split(endpoints, 2))
            ],
        }
    )
