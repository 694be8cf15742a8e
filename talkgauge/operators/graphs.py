"""PageRank and connected components on undirected graphs, given as edges between ``a`` and ``b``.

Both algorithms iterate with joins and aggregations, and truncate their lineage by writing to shared
storage. Every aggregation is partially computed before its shuffle, and every join is either salted
or can be split by adaptive query execution (AQE), so high-degree nodes do not cause straggler tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.operators.frames import union_by_name
from talkgauge.operators.groups import lookup_join
from talkgauge.sources.workspace import checkpoint, materialize
from talkgauge.workers import register_modules_by_value

ARCS_PER_SLICE = 2**16

_STEPS_PER_CHECKPOINT = 4
_SLICE = ["neighbour", "slice"]


def to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed (``node``, ``neighbour``) edges."""
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return links.select("*", F.inline(F.array(*directions))).drop("a", "b")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the step weights of the Chebyshev semi-iterative method (Golub and Varga, 1961)."""
    yield 1.0
    omega = 2.0
    while True:
        omega = round(1 / (1 - damping**2 * omega / 4), 2)
        yield omega


def _n_slices() -> Column:
    return F.ceil(F.col("n_links") / ARCS_PER_SLICE)


def partition_graph(links: DataFrame) -> DataFrame:
    """Return the weighted directed edges, plus a self-loop per node that holds its strength and degree.

    The result is partitioned by ``neighbour`` and ``slice``, and cached. Edges to a high-degree node
    are salted across several slices to avoid skew. Lost partitions are recomputed from a checkpoint.
    """
    edges = to_bidirectional_edges(
        checkpoint(links.select("a", "b", F.col("weight").cast("double")))
    )
    node_stats = edges.groupBy("neighbour").agg(
        F.sum("weight").alias("strength"), F.count("*").alias("n_links")
    )
    hubs = node_stats.filter(_n_slices() > 1).select(
        "neighbour", _n_slices().alias("n_slices")
    )
    slice_id = F.pmod(F.xxhash64("node"), "n_slices")
    salted_edges = lookup_join(edges, hubs, ["neighbour"], "left").withColumn(
        "slice", slice_id
    )
    # Each node reads its own state via a self-loop, so an iteration references the previous state only once.
    self_loops = node_stats.withColumn("node", F.col("neighbour"))
    graph = union_by_name(salted_edges.drop("n_slices"), self_loops).fillna(
        {"slice": 0}
    )
    n_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint(graph).repartition(n_partitions, *_SLICE).persist()


def with_neighbour_flows(graph: DataFrame, state: DataFrame) -> DataFrame:
    """Join each edge to its neighbour's ``flow`` and ``previous`` flow, shuffling only ``state``."""
    slices = F.explode(F.sequence(F.lit(0), _n_slices() - 1)).alias("slice")
    flows = state.select(F.col("node").alias("neighbour"), slices, "flow", "previous")
    return graph.join(flows.hint("shuffle_hash"), _SLICE)


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute each ``node``'s degree ``n_links`` and ``rank`` from edges with a ``weight``. Ranks sum to 1.

    The algorithm iterates on a node's *flow*, its rank per unit of edge weight. Each iteration sets
    the flow to a constant plus ``damping`` times the weighted mean of the neighbours' flows. This is
    a contraction mapping, so the step size bounds the remaining error, and the loop stops once every
    rank is guaranteed to be within the relative ``tolerance``. Undirected edges also allow Chebyshev
    acceleration, which needs about a third as many iterations.
    """
    graph = partition_graph(links)
    is_self_loop = F.col("weight").isNull()
    strength = F.col("strength")
    n_nodes, mean_strength = graph.agg(
        F.count(strength), F.coalesce(F.avg(strength), F.lit(1.0))
    ).first()
    aggregates = [
        F.sum(F.col("weight") * F.col("flow")).alias("inflow"),
        F.max(F.when(is_self_loop, F.col("flow"))).alias("previous"),
        F.max(F.when(is_self_loop, F.col("previous"))).alias("earlier"),
        F.max(strength).alias("strength"),
        F.max("n_links").alias("n_links"),
    ]
    jacobi_flow = (1 - damping + damping * F.col("inflow")) / strength
    error_bound = (
        F.max(F.abs(jacobi_flow - F.col("previous"))) * damping / (1 - damping)
    )
    is_within_tolerance = error_bound <= tolerance * (F.min(jacobi_flow) - error_bound)

    initial_flow = (1 - damping) / strength + damping / mean_strength
    state = graph.filter(is_self_loop).withColumns(
        {"flow": initial_flow, "previous": initial_flow}
    )
    step_weights = _chebyshev_weights(damping)
    converged = False
    while not converged:
        for _ in range(_STEPS_PER_CHECKPOINT):
            accelerated_flow = F.col("earlier") + next(step_weights) * (
                jacobi_flow - F.col("earlier")
            )
            state = (
                with_neighbour_flows(graph, state)
                .groupBy("node")
                .agg(*aggregates)
                .withColumn("flow", accelerated_flow)
            )
        state = checkpoint(state)
        (converged,) = state.agg(F.coalesce(is_within_tolerance, F.lit(True))).first()
    graph.unpersist()
    return state.select(
        "node", "n_links", (jacobi_flow * strength / n_nodes).alias("rank")
    )


def _local_connected_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch of edges to the lowest-hash node reachable within that batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate([batch["hash_a"], batch["hash_b"]])
        hash_order = hashes.argsort()
        a, b = np.split(hash_order.argsort()[endpoints.indices], 2)
        parent = np.arange(len(hashes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "hash": hashes[hash_order][parent],
                "id": nodes.take(parent),
            }
        )


def _assign_components(links: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in one contraction pass."""
    register_modules_by_value(__name__)
    node_type = links.schema["a"].dataType.simpleString()
    hashed_edges = links.withColumns(
        {f"hash_{endpoint}": F.xxhash64(F.lit(salt), endpoint) for endpoint in "ab"}
    )
    candidates = hashed_edges.mapInArrow(
        _local_connected_components, f"node {node_type}, hash BIGINT, id {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("hash", "id"))["id"].alias("component")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` that is linked to another node with the ID of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each pass, every node merges
    into the lowest-hash node reachable within a batch of edges; the candidates always include its
    direct neighbours. Each pass removes a constant fraction of the nodes, so even a long chain
    needs only a logarithmic number of progressively smaller passes.
    """

    def deduplicate_edges(edges: DataFrame) -> DataFrame:
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        return materialize(
            edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct(),
            "links",
        )

    mappings = []
    remaining_edges = deduplicate_edges(links)
    while not remaining_edges.isEmpty():
        mapping = materialize(
            _assign_components(remaining_edges, salt=len(mappings)), "merges"
        )
        mappings.append(mapping)
        for endpoint in "ab":
            relabelled = lookup_join(
                remaining_edges, mapping.toDF(endpoint, "moved"), [endpoint]
            )
            remaining_edges = relabelled.drop(endpoint).withColumnRenamed(
                "moved", endpoint
            )
        remaining_edges = deduplicate_edges(remaining_edges)

    labels = remaining_edges.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
