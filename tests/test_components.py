"""Connected components against a plain search over small graphs made for the test."""

import random

import pytest

from quarry.operators.components import connected_components


def search(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def graphs():
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    rng.shuffle(chain)
    sparse = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    star = [(500, i) for i in range(200)]
    odd = [(1, 1), (2, 3), (3, 2), (2, 3), (None, 4), (5, None), (7, 6)]
    return {"chain": chain, "sparse": sparse, "star": star, "odd": odd, "none": []}


@pytest.mark.parametrize("name", list(graphs()))
def test_components_match_a_search(spark, name):
    links = graphs()[name]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(dict(rows))
    assert dict(rows) == search(links)
