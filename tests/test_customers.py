import datetime as dt

import pytest


def _brute_force_clusters(rows):
    """Union-find over every pair of accounts: quadratic, fine for a few hundred test rows."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def keys(r):
        cid, email, street, zipcode = r
        out = set()
        if email is not None and email.strip(" ") != "":
            out.add(("e", email.strip(" ").lower()))
        if street is not None and zipcode is not None:
            out.add(("a", street.strip(" ").lower(), zipcode.strip(" ")))
        return out

    ks = {r[0]: keys(r) for r in rows}
    ids = sorted(parent)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if ks[a] & ks[b]:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in ids:
        comps.setdefault(find(x), []).append(x)
    return {x: (min(c), len(c)) for c in comps.values() for x in c}


def test_rfm_positions_are_distributed_but_exact(spark, sf001):
    from pyspark.sql import functions as F

    from tallyhouse.operators.ranking import global_positions

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id"))
    pos = global_positions(df, [F.col("v").desc(), F.col("id").asc()], "p").orderBy("p").collect()
    assert [r.p for r in pos] == list(range(1, 5001))
    assert [r.v for r in pos] == sorted((r.v for r in pos), reverse=True)
