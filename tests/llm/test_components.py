"""Tests for connected components and the within-bucket comparisons that produce their edges."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skipcast.llm.arrays import to_list_array, intersection_sizes
from skipcast.llm.buckets import BucketCollisions
from skipcast.llm.components import connected_components, local_components
from tests.llm.support import components, table

EDGE_SCHEMA = "a bigint, b bigint"


def make_edge_case_graph() -> list[tuple[int, int]]:
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(150)]
    star = [(-5, node) for node in range(1000, 1150)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [
        *chain,
        *star,
        *random_edges,
        (7000, 7000),
        (-(2**63), 2**63 - 1),
        *chain[:5],
    ]
    rng.shuffle(edges)
    return edges


def test_local_components_match_reference():
    edges = make_edge_case_graph()
    nodes, roots = local_components(*np.array(edges).T)
    assert dict(zip(nodes, roots, strict=True)) == components(nodes, edges)


@pytest.mark.parametrize("links_per_task", [60, 1_000_000])
def test_components_do_not_depend_on_task_size(spark, links_per_task):
    edges = make_edge_case_graph()
    result_df = connected_components(
        table(spark, edges, EDGE_SCHEMA).repartition(4), links_per_task
    )
    assert dict(result_df.collect()) == components(
        {node for edge in edges for node in edge}, edges
    )


def test_intersection_sizes_match_set_intersections():
    rng = random.Random(2)
    sets = [rng.sample(range(-20, 20), rng.randrange(10)) for _ in range(12)]
    lists = to_list_array(np.array(sum(sets, [])), list(map(len, sets)))
    expected = np.array([[len({*a} & {*b}) for b in sets] for a in sets])
    assert (intersection_sizes(lists, lists) == expected).all()
    assert (
        intersection_sizes(lists.slice(2, 3), lists.slice(4)) == expected[2:5, 4:]
    ).all()


def test_oversized_bucket_preserves_all_edges(spark):
    def is_adjacent(left, right):
        return abs(left["node"].to_numpy()[:, None] - right["node"].to_numpy()) == 1

    node_ids = random.Random(3).sample(range(120), 70)
    nodes_df = table(
        spark, [(node, [1]) for node in node_ids], "node bigint, buckets array<bigint>"
    )
    edges = [pair for pair in combinations(node_ids, 2) if abs(pair[0] - pair[1]) == 1]
    collisions = BucketCollisions.among(nodes_df, piece_rows=8)
    assert collisions.is_crowded

    result_df = collisions.components(lambda tiles: tiles, is_adjacent)
    assert dict(result_df.collect()) == components(
        {node for edge in edges for node in edge}, edges
    )
    total_degree_df = collisions.links(lambda tiles: tiles, is_adjacent).agg(
        F.sum("partners")
    )
    assert total_degree_df.first()[0] == 2 * len(edges)


def test_skips_comparisons_within_largest_clique_of_bucket(spark):
    def match_all(left, right):
        return np.ones((len(left), len(right)), bool)

    nodes_df = table(
        spark, [(node, [1]) for node in range(70)], "node bigint, buckets array<bigint>"
    )
    clique_df = table(
        spark, [(node, 0) for node in range(50)], "node bigint, root bigint"
    )
    edges_df = BucketCollisions.among(nodes_df, piece_rows=8).links(
        lambda tiles: tiles, match_all, clique_df
    )
    assert dict(edges_df.groupBy("node").sum("partners").collect()) == {
        node: 20 if node < 50 else 69 for node in range(70)
    }
