import random

import pytest

from barlake.llm import components as cp


def smallest_reachable(links):
    """Smallest id reachable from each id, by spreading it over the links until nothing changes."""
    least = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def random_links(seed, ids, n):
    rng = random.Random(seed)
    return [(rng.randrange(ids), rng.randrange(ids)) for _ in range(n)]


SHAPES = {
    "none": [],
    "loops only": [(3, 3), (4, 4)],
    "chain upwards": [(k, k + 1) for k in range(70)],
    "chain in mixed order": [(k * 37 % 101, (k + 1) * 37 % 101) for k in range(100)],
    "hub with the largest id": [(500, k) for k in range(90)],
    "hub with the smallest id": [(k, 0) for k in range(1, 90)] * 2,
    "sparse": random_links(1, 300, 140),
    "dense": random_links(2, 300, 400),
}


@pytest.mark.parametrize("sent", [True, False])
@pytest.mark.parametrize("shape", SHAPES)
def test_every_id_finds_the_smallest_it_can_reach(spark, monkeypatch, shape, sent):
    if not sent:
        monkeypatch.setattr(cp, "SENT_IDS", 0)
    links = SHAPES[shape]
    found = cp.components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {node: low for node, low in smallest_reachable(links).items() if node != low}
    assert len(found) == len(expected) and {r.id: r.component_id for r in found} == expected
