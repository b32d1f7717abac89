"""Connected components by iterative graph contraction.

Each phase labels every node with the ID of the minimum-hash node within two hops, then merges nodes that share a
label. The graph shrinks severalfold per phase, so even a long chain needs only a logarithmic number of phases.
(Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018.)
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from slotcast.session import materialize


def with_components(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the representative node ID of each row's connected component.

    ``edges`` holds undirected edges between the 64-bit node IDs ``a`` and ``b``. No task collects a whole component or
    adjacency list, and each phase is materialized, so losing an executor recomputes at most one phase.
    """
    mappings = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_merge_neighbours(edges, len(mappings)), "merges")
        mappings.append(mapping)
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    result = df.withColumn("component", col(node_column))
    if not mappings:
        return result
    # Compose the mappings in reverse order, since later phases are smaller, then join to the input only once.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _relabel_nodes(mappings.pop(), "_name", final_mapping)
    return _relabel_nodes(result, "component", final_mapping)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct(), "edges")


def _merge_neighbours(edges: DataFrame, phase: int) -> DataFrame:
    def min_by_hash(column: str) -> Column:
        return min_by(column, xxhash64(lit(phase), column)).alias("_name")

    # Each node is also its own neighbour.
    endpoint = explode(array("a", "b"))
    neighbours = edges.withColumn("_node", endpoint).withColumn("_other", endpoint)
    one_hop_labels = neighbours.groupBy("_other").agg(min_by_hash("_node"))
    return (
        neighbours.join(one_hop_labels, "_other")
        .groupBy("_node")
        .agg(min_by_hash("_name"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(col("_node").alias(column), col("_name").alias("_new"))
    return (
        df.join(labels, column, "left")
        .withColumn(column, coalesce("_new", column))
        .select(*df.columns)
    )
