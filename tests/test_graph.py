import random
from collections import defaultdict
from itertools import pairwise

from riskloom import workspace
from riskloom.operators.graph import (
    to_undirected_graph,
    connected_components,
    find_nearest_sources,
)


def make_undirected_graph(spark, edges):
    return to_undirected_graph(spark.createDataFrame(edges, "a long, b long"))


def compute_distances(edges, source):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_of_chain_star_and_random_graphs(spark, either_slicing):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(1050, leaf) for leaf in range(1000, 1100) if leaf != 1050]
    random_edges = [tuple(rng.sample(range(2000, 2080), 2)) for _ in range(50)]
    edges = chain_edges + star_edges + random_edges
    nodes = sorted({node for edge in edges for node in edge})
    components = connected_components(make_undirected_graph(spark, edges))
    assert sorted(components.collect()) == [
        (node, min(compute_distances(edges, node))) for node in nodes
    ]


def assert_nearest_sources(spark, edges, sources):
    candidates = defaultdict(list)
    for source in sources:
        for node, distance in compute_distances(edges, source).items():
            candidates[node].append((distance, source))
    sources_df = spark.createDataFrame([(source,) for source in sources], "node long")
    actual = find_nearest_sources(
        make_undirected_graph(spark, edges), sources_df
    ).select("node", "distance", "source")
    assert sorted(actual.collect()) == [
        (node, *min(pairs)) for node, pairs in sorted(candidates.items())
    ]


def test_nearest_sources_with_ties_cycles_and_disconnected_components(
    spark, either_slicing
):
    edges = [
        *pairwise(range(24)),
        (3, 5),
        *((6, leaf) for leaf in range(100, 160)),
        (50, 51),
    ]
    assert_nearest_sources(spark, edges, [4, 0, 2, 99])


def test_deep_search_cleans_up_unused_intermediate_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    midpoint_tie_edges = list(pairwise(range(1000, 1061)))
    assert_nearest_sources(
        spark, midpoint_tie_edges + list(pairwise(range(100))), [1060, 1000, 0]
    )
    assert len(list(tmp_path.iterdir())) < 20
