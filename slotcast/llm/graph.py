"""Connected components for graphs that consist mostly of small clusters."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from slotcast.llm.hot_keys import salted_join
from slotcast.operators.components import with_components
from slotcast.session import materialize


def components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return ``node`` and ``component`` for every edge endpoint in columns ``a`` and ``b``.

    A component is identified by one of its node ids. Each task first runs union-find on its own edges. Only edges
    between different tasks' trees remain for the distributed contraction, which eliminates most of its rounds.
    """

    def build_local_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _build_spanning_forest(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_spanning_forest(pa.Table.from_batches(buffer))

    edges = materialize(edges.select("a", "b"), "links")
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    trees = materialize(
        edges.coalesce(num_tasks).mapInArrow(
            build_local_forests, "node long, root long"
        ),
        "trees",
    )
    roots = trees.groupBy("node").agg(F.min("root").alias("a"))
    root_edges = trees.join(roots, "node").select("a", col("root").alias("b"))
    return materialize(
        with_components(roots, "a", root_edges).select("node", "component"),
        "components",
    )


def map_to_components(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    output_col: str | None = None,
    hubs: bool = False,
) -> DataFrame:
    """Map the node ids in ``column`` to component ids in ``output_col``, overwriting ``column`` by default.

    Isolated nodes map to themselves. Set ``hubs`` to use a salted join when ``column`` may be heavily skewed.
    """
    lookup_df = mapping.select(
        col("node").alias(column), col("component").alias("_component")
    )
    joined = (
        salted_join(df, lookup_df, [column], "left")
        if hubs
        else df.join(lookup_df, column, "left")
    )
    return joined.withColumn(output_col or column, coalesce("_component", column)).drop(
        "_component"
    )


def _build_spanning_forest(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
