"""Test connected components on graphs with known components."""

from collections import defaultdict

from moodmill.execution import create_local_df
from moodmill.operators.components import connected_components
from tests.support import collect_rows


def compute_components(spark, edges, node_type="bigint", **options):
    edges_df = create_local_df(
        spark,
        [{"a": src, "b": dst} for src, dst in edges],
        f"a {node_type}, b {node_type}",
    )
    nodes_by_component = defaultdict(list)
    for row in collect_rows(connected_components(edges_df, **options)):
        nodes_by_component[row["component"]].append(row["node"])
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
    return sorted(map(sorted, nodes_by_component.values()))


def test_finds_chain_star_and_pair_components_across_partitions(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, node) for node in range(1_000, 1_200)]
    pairs = [[2 * node, 2 * node + 1] for node in range(2_000, 2_050)]
    edges = [*chain, *star, *pairs, (1, 0), (0, 1), (None, 5), (9_999, 9_999)]
    assert compute_components(spark, edges, links_per_task=100) == [
        [-1, *range(1_000, 1_200)],
        [*range(301)],
        *pairs,
    ]


def test_handles_int32_node_ids_and_empty_graph(spark):
    assert compute_components(spark, [(3, 1), (1, 2)], "int") == [[1, 2, 3]]
    assert compute_components(spark, []) == []
