"""Connected components against plain union of sets."""

from __future__ import annotations

import random

import pytest

from millrace.llm.graphs import connected_components


def smallest_reachable(links):
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


CHANCE = random.Random(5)
SHUFFLED = CHANCE.sample(range(40), 40)


@pytest.mark.parametrize("links", [
    [],
    [(3, 3)],
    list(zip(SHUFFLED, SHUFFLED[1:])),
    [(CHANCE.randrange(90), CHANCE.randrange(90)) for _ in range(60)] * 2,
], ids=["none", "self", "chain", "scattered"])
def test_components_match_union_of_sets(spark, tmp_path, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    want = {x: c for x, c in smallest_reachable(links).items() if x in linked and x != c}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)
