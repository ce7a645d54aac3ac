"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is polylogarithmic in the component size, so long chains converge quickly. Each node's minimum
neighbour is found by aggregation, so the adjacency lists of high-degree nodes are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from aquatally.execution import Store, materialize


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, store: Store = materialize
) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    Roots and isolated nodes are omitted. ``store`` writes each iteration to the shared directory.
    """
    links = store(
        edges.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .filter("node <> root")
        .distinct()
    )
    while not _is_star_forest(links):
        links = store(_small_star(_large_star(links)))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return links.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    return (
        links.join(min_neighbours, "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself the root of another node."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or("has_root").alias("has_root")
    )
    return degrees.filter("has_root AND links > 1").isEmpty()
