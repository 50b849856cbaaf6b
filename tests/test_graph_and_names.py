"""Product families and near-duplicate names against brute-force versions."""

import itertools
import re

import pytest
from shelfscope.operators.components import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_small_graph(spark):
    # A chain, a star around a hot node, an isolated node and a self loop.
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (100, 101), (100, 102), (100, 103), (7, 7)]
    nodes = [1, 7, 100, 200]
    got = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert got == _union_find(nodes, edges)


def _tokens(name):
    return {t for t in re.split(r"[^\w]+|_", name.lower()) if t}


def test_similar_sets_beyond_identical(spark):
    from shelfscope.operators.similarity import similar_pairs
    # Made-up token sets: ten shared tokens plus one extra make an index of 10/11.
    base = [f"t{i}" for i in range(10)]
    items = spark.createDataFrame(
        [(1, base), (2, base + ["x"]), (3, base[:5]), (4, base[:5]), (5, [])],
        "id bigint, tokens array<string>")
    got = {(r["id_a"], r["id_b"]): round(r["similarity"], 6) for r in similar_pairs(items).collect()}
    assert got == {(1, 2): round(10 / 11, 6), (3, 4): 1.0}
