"""Connected components on made-up links, compared with a union-find."""

import random

from starweave.operators.graph import connected_components


def components(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent if root(x) != x}


def found(spark, pairs):
    df = spark.createDataFrame(pairs, "left long, right long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_star_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    rng.shuffle(chain)
    star = [(50, i) for i in range(400, 600)]
    loose = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
    odd = [(7, 7), (None, 8), (9, 8), (8, 9), (8, 9)]
    pairs = chain + star + loose + odd
    assert found(spark, pairs) == components(pairs)


def test_no_links(spark):
    assert found(spark, []) == {}
