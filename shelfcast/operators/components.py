"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes on average, so even a long chain converges in a
logarithmic number of iterations, each on a smaller graph than the last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfcast.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame, max_local_edges: int = 0) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest member) and the component ``size``.

    Args:
        edges: Two non-null columns of the same type. Edges are undirected, and duplicates and
            self-loops are ignored.
        max_local_edges: Once an iteration leaves at most this many edges, a single task contracts
            the rest. This avoids many small final iterations and does not affect the result.
    """
    with Scratch() as scratch:
        graph = scratch.store(_normalize_edges(edges))
        mappings = []
        while True:
            mapping = scratch.store(_choose_representatives(graph, seed=len(mappings)))
            mappings.append(mapping)
            mapped_edges = graph.join(mapping.toDF("a", "to_a"), "a").join(
                mapping.toDF("b", "to_b"), "b"
            )
            prev_graph, graph = graph, scratch.store(
                _normalize_edges(mapped_edges.select("to_a", "to_b"))
            )
            scratch.release(prev_graph)
            if (num_edges := graph.count()) <= max_local_edges:
                break

        labels = _contract_small_graph(graph) if num_edges else mappings.pop()
        for mapping in reversed(mappings):
            # A representative with no later label had no edges left, so its component was complete.
            labels = mapping.join(
                labels.toDF("leader", "final"), "leader", "left"
            ).select("node", coalesce("final", "leader").alias("leader"))
        labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    # Materialize both sides so AQE can split the skewed join partition of a giant component.
    return labels.join(materialize(components), "leader").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_small_graph(graph: DataFrame) -> DataFrame:
    """Map each node of a small graph to its component's root using hooking and pointer jumping."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            [*table["a"].chunks, *table["b"].chunks]
        ).dictionary_encode()
        a, b = endpoints.indices.to_numpy().reshape(2, -1)
        parent = np.arange(len(endpoints.dictionary))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        yield pa.record_batch(
            [endpoints.dictionary, endpoints.dictionary.take(parent)], ["a", "b"]
        )

    return graph.coalesce(1).mapInArrow(contract, graph.schema).toDF("node", "leader")
