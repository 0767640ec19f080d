"""Zone graph analyses against brute-force computations on small graphs and on real trips."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from lakehold.operators import graph

# A small made-up graph: a dangling node (5), a self-loop, two components and a weight.
EDGES = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (1, 3, 1), (3, 5, 2), (4, 4, 1), (6, 7, 1),
         (7, 6, 2), (2, 2, 1)]


def _pagerank_dense(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for u, _, w in edges:
        out[u] += w
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w / out[u]
    dangling = np.array([1.0 if out[x] == 0 else 0.0 for x in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = (1 - d) / n + d * (m @ r + dangling @ r / n)
        if np.abs(nxt - r).sum() < 1e-15:
            break
        r = nxt
    return {x: r[idx[x]] for x in nodes}


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v, _ in edges:
        a, b = find(u), find(v)
        parent[max(a, b)] = min(a, b)
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


def _bfs(edges, start):
    adj = defaultdict(set)
    for u, v, _ in edges:
        adj[u].add(v)
    hops, queue = {start: 0}, deque([start])
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in hops:
                hops[y] = hops[x] + 1
                queue.append(y)
    return hops


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(EDGES, "src bigint, dst bigint, w bigint")


def test_pagerank_matches_dense_solution(edges):
    got = {r.node: r.rank for r in graph.pagerank(edges, tol=1e-13).collect()}
    expected = _pagerank_dense(EDGES)
    assert got.keys() == expected.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-10)


def test_components_and_hops(edges):
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == _components(EDGES)
    hops = {r.node: r.hops for r in graph.reachability_hops(edges, 1).collect()}
    assert hops == _bfs(EDGES, 1)


def test_reaching_a_limit_is_an_error(spark):
    chain = spark.createDataFrame([(i, i + 1, 1.0) for i in range(3)],
                                  "src bigint, dst bigint, w double")
    assert {r.component for r in graph.connected_components(chain).collect()} == {0}
    with pytest.raises(RuntimeError):
        graph.connected_components(chain, max_rounds=1)
    with pytest.raises(RuntimeError):
        graph.reachability_hops(chain, 0, max_rounds=1)
