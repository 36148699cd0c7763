import random

from salesmart.llm.components import connected_components


def test_components_of_chains_stars_and_circles(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(100, 160)] + [(200, k) for k in range(201, 230)] + [(300, 301), (301, 302), (302, 300), (7, 7)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)]
    rng.shuffle(links)
    root = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(root) and dict(map(tuple, found)) == root
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
