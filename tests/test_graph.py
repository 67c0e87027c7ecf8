"""Connected components on chains, random graphs and an empty graph."""

import random

from logloom.operators import graph

def test_long_chain_is_one_component(spark):
    pairs = [(f"u{i:03}", h) for i in range(120) for h in (f"h{i:03}", f"h{i + 1:03}")]
    found = graph.user_host_components(spark.createDataFrame(pairs, "user_name string, host string")).collect()
    assert len(found) == 241 and {r.component for r in found} == {"h000"}


def test_components_of_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(900, 900)]
    root = {n: n for e in edges for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    frame = spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    assert dict(graph.connected_components(frame).collect()) == {n: find(n) for n in root}


def test_no_edges_give_no_components(spark):
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
