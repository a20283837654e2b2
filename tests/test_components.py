"""Connected components against an in-memory union-find on small graphs."""

from __future__ import annotations

import random

import pytest

from shelfwise.operators.components import connected_components


def brute_force(nodes, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    label = {x: max(g) for g in groups.values() for x in g}
    return {n: label.get(n, n) for n in nodes if n is not None}


def run(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return {r.node: r.label for r in connected_components(n, e).collect()}


def test_chain_star_and_isolated(spark):
    nodes = [f"{i:03d}" for i in range(12)] + [None]
    # a long chain, a star, a cycle, a self-loop, a repeated edge and a null end
    edges = [("000", "001"), ("001", "002"), ("002", "003"), ("003", "004"),
             ("005", "006"), ("005", "007"), ("005", "008"),
             ("009", "010"), ("010", "009"), ("011", "011"), ("000", None)]
    assert run(spark, nodes, edges) == brute_force(nodes, edges)


def test_edges_reaching_outside_nodes_still_connect(spark):
    nodes = ["a", "c"]
    edges = [("a", "b"), ("b", "c")]
    assert run(spark, nodes, edges) == {"a": "c", "c": "c"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:04d}" for i in range(300)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    # a long path in shuffled order makes many rounds necessary
    path = nodes[:60]
    rnd.shuffle(path)
    edges += list(zip(path, path[1:]))
    assert run(spark, nodes, edges) == brute_force(nodes, edges)


def test_hub_with_many_neighbours_and_a_tail(spark):
    # one node holding most edges, as a hot key would, plus a chain leaving it
    hub = "h"
    leaves = [f"l{i:04d}" for i in range(600)]
    chain = [f"c{i:03d}" for i in range(40)]
    edges = [(hub, x) for x in leaves] + [(hub, chain[0])] + list(zip(chain, chain[1:]))
    edges += [("z1", "z2")]
    nodes = [hub, *leaves, *chain, "z1", "z2", "alone"]
    assert run(spark, nodes, edges) == brute_force(nodes, edges)
