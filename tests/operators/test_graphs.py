import random
from itertools import pairwise, product

import pytest

from parcelyard.operators.graphs import (
    shortest_paths,
    traverse_hierarchy,
    connected_components,
)
from parcelyard.plans.scans import hub_fastest_routes
from tests.support import assert_rows_equal


def compute_all_pairs_shortest_paths(edges):
    distances = {(source, target): (cost, 1) for source, target, cost in edges}
    nodes = sorted({node for pair in distances for node in pair})
    for via, source, target in product(nodes, repeat=3):
        if (source, via) in distances and (via, target) in distances:
            distance = tuple(
                map(sum, zip(distances[source, via], distances[via, target]))
            )
            distances[source, target] = min(
                distances.get((source, target), distance), distance
            )
    return [
        (*pair, *distance) for pair, distance in distances.items() if pair[0] != pair[1]
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(199, leaf) for leaf in range(100, 150)] * 2
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        spark.createDataFrame([*edges, (500, 500)], "left long, right long")
    )
    assert_rows_equal(
        components_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark):
    rng = random.Random(2)
    pairs = {tuple(rng.sample(range(14), 2)) for _ in range(35)}
    edges = [(*pair, rng.randint(1, 3)) for pair in sorted(pairs)] + [
        (20, 21, 1),
        (21, 22, 1),
        (20, 22, 2),
    ]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, "source int, target int, cost long")
    )
    assert_rows_equal(paths_df, compute_all_pairs_shortest_paths(edges))


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(
            {node: node - 1 if node else None for node in range(70)}, id="deep chain"
        ),
        pytest.param(
            {node: (node + 1) % 37 for node in range(45)}, id="long loop with tails"
        ),
        pytest.param({0: 1, 1: 0, 2: 3, 3: 4, 4: 5, 5: 2}, id="only loops"),
        pytest.param(
            {
                node: random.Random(node).choice([None, *range(60)])
                for node in range(60)
            },
            id="random",
        ),
    ],
)
def test_traverse_hierarchy_matches_naive_traversal(spark, parents):
    ancestor_paths = {node: [node] for node in parents}
    for path in ancestor_paths.values():
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])

    def build_expected_row(node):
        root = ancestor_paths[node][-1]
        depth = len(ancestor_paths[node]) - 1
        total_weight = sum(
            descendant + 1
            for descendant, path in ancestor_paths.items()
            if node in path
        )
        return (
            (node, root, depth, total_weight)
            if parents[root] is None
            else (node, None, None, total_weight)
        )

    nodes = [(node, parent, node + 1) for node, parent in parents.items()]
    hierarchy_df = traverse_hierarchy(
        spark.createDataFrame(nodes, "node int, parent int, weight long")
    )
    assert_rows_equal(hierarchy_df, map(build_expected_row, parents))
