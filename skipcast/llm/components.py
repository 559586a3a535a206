"""Connected components by repeated local contraction.

Each task contracts its own edges and labels every node with the smallest node in its local
component. A node with several such roots links them, and these edges form the next, strictly
smaller graph. A node has at most one root per task, so even a hub with a third of all edges does
not cause skew.
See Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipcast.operators.lookup import lookup
from skipcast.runtime.storage import materialize_with_metrics

NODE = "node"
ROOT = "root"

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component (``root``).

    ``edges`` has two columns of non-null long ids; edges are undirected and may be duplicated.
    Each task buffers about ``links_per_task`` edges at a time, which does not affect the result.
    """
    # Sort so that a retried task produces the same roots as the lost attempt.
    sorted_edges = edges.sortWithinPartitions(*edges.columns)
    return merge_roots(
        _compute_local_roots(sorted_edges, links_per_task), links_per_task
    )


def merge_roots(roots: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Merge task-local ``node`` and ``root`` assignments into global connected components.

    Each root must also appear as a node, with itself as its root.
    """
    min_root = F.array_min("roots").alias(ROOT)
    levels = []
    while True:
        level, metrics = materialize_with_metrics(
            roots.groupBy(NODE).agg(F.collect_set(ROOT).alias("roots")),
            open=F.zeroifnull(F.sum(F.size("roots") - 1)),
        )
        levels.append(level.select(NODE, min_root))
        edges = level.select(F.explode("roots").alias(NODE), min_root).filter(
            f"{NODE} != {ROOT}"
        )
        if metrics["open"] <= links_per_task:
            break
        num_partitions = math.ceil(metrics["open"] / links_per_task)
        roots = _compute_local_roots(
            _repartition_links(edges.distinct(), num_partitions, len(levels)),
            links_per_task,
        )
    if metrics["open"]:
        # The count above guarantees that the remaining edges between roots fit in one task.
        levels.append(_compute_local_roots(edges.repartition(1), links_per_task))

    result = levels.pop()
    for level in reversed(levels):
        root_mapping = result.toDF(ROOT, "final")
        joined = lookup(level, root_mapping, [ROOT], match_nulls=False, row_id=[NODE])
        result = joined.select(NODE, F.coalesce("final", ROOT).alias(ROOT))
    return result


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-memory edge list's sorted nodes and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _compute_local_roots(edges: DataFrame, links_per_task: int) -> DataFrame:
    contract = partial(_contract_links, links_per_task=links_per_task)
    return edges.mapInArrow(contract, f"{NODE} bigint, {ROOT} bigint")


def _repartition_links(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Repartition edges by a randomly chosen endpoint, so that even a sorted chain contracts.

    Uses range rather than hash partitioning so that a hub's edges can span several partitions.
    """
    sort_keys = [
        F.least(*(F.xxhash64(F.lit(seed), endpoint) for endpoint in (NODE, ROOT))),
        NODE,
        ROOT,
    ]
    return edges.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _contract_links(
    batches: Iterator[pa.RecordBatch], links_per_task: int
) -> Iterator[pa.RecordBatch]:
    def contract(edges: pa.Table) -> pa.RecordBatch:
        components = local_components(
            *(endpoints.to_numpy() for endpoints in edges.columns)
        )
        return pa.record_batch(list(components), names=[NODE, ROOT])

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges > links_per_task:
            yield contract(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield contract(pa.Table.from_batches(buffer))
