import random

from tallyhouse.operators.components import connected_components


def _brute(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo.extend(near[x])
    return out


def test_long_chains_and_random_graphs(spark):
    rnd = random.Random(7)
    n = 400
    falling = [1, *range(n, 1, -1)]
    shuffled = rnd.sample(range(1000, 1000 + n), n)
    links = [*zip(falling, falling[1:]), *zip(shuffled, shuffled[1:])]
    links += [(rnd.randrange(5000, 5400), rnd.randrange(5000, 5400)) for _ in range(180)]
    links += [(9000, 9000), (9001, 9000), (9001, 9000)]
    df = spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
