"""Vector and web page operators against brute-force versions, on small made-up rows."""

import hashlib

import numpy as np
import pytest

from tallyhouse.llm import embedding_dedup, vector_search, warc
from tallyhouse.session import new_run_dir

SCHEMA = "vec_id long, embedding array<double>, label int, id string, cell string"


def vector_frame(spark, ids, vectors):
    return spark.createDataFrame([(int(i), None if v is None else [None if x is None else float(x) for x in v], 0, "x", "y") for i, v in zip(ids, vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(12, 8))
    v = centres[rnd.integers(0, 12, 400)] + rnd.normal(size=(400, 8)) * rnd.choice([0, 0.2, 0.35, 0.6], 400)[:, None]
    v[5] = 0
    v[7] = v[8] * 3
    return rnd.permutation(2000)[:400], v


def test_near_duplicate_vectors_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 32)
    ids, v = vectors
    length = np.linalg.norm(v, axis=1)
    unit = v / np.maximum(length, 1e-300)[:, None]
    linked = (unit @ unit.T >= 0.9) & (length > 0)[:, None] & (length > 0)
    np.fill_diagonal(linked, False)
    label = ids.copy()
    while (new := np.minimum(label, np.where(linked, label, 1 << 60).min(axis=1))).tolist() != label.tolist():
        label = new
    want = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}
    odd = {5000: None, 5001: [None] * 8, 5002: [float("nan")] * 8, 5003: [float("inf")] + [0.0] * 7, 5004: []}
    want |= {i: (0, i, True) for i in odd}
    df = vector_frame(spark, [*ids, *odd, *ids[:3]], [*v, *odd.values(), *v[:3]])
    assert {r[0]: tuple(r[1:]) for r in embedding_dedup.near_duplicate_vectors(df).collect()} == want
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_are_copied_to_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    rnd = np.random.default_rng(5)
    units = rnd.normal(size=(800, 4))
    units /= np.linalg.norm(units, axis=1)[:, None]
    df = spark.createDataFrame([(i, 1, u.tolist()) for i, u in enumerate(units)], "id long, copies long, unit array<double>")
    got = embedding_dedup.tile_links(df, 0.9).groupBy("id").agg({"n_links": "sum"}).collect()
    want = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert {r[0]: r[1] for r in got} == {i: n for i, n in enumerate(want) if n}
    assert embedding_dedup.block_count(800, 4) == embedding_dedup.block_count(400_000, 64) == 8  # not one for each tile
    assert embedding_dedup.block_count(4_000_000, 64) == 62  # a block's memory is bounded


def test_quantisation_bounds_hold_at_the_threshold():
    rnd = np.random.default_rng(1)
    a = rnd.normal(size=(300, 24))
    a /= np.linalg.norm(a, axis=1)[:, None]
    exact = np.einsum("nd,md->nm", a, a)
    for threshold in (exact[3, 9], exact[20, 7], 0.5):
        assert (embedding_dedup.links_between(a, a, threshold) == (exact >= threshold)).mean() > 0.99999


def test_top_k_matches_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    ids, v = vectors
    whole = np.floor(v * 1024).astype(np.int64)
    scores = whole @ whole.T
    want = set()
    for q in np.flatnonzero(ids % 10 == 0):
        best = [j for j in np.lexsort((ids, -scores[q])) if j != q][:10]
        want |= {(int(ids[q]), k + 1, int(ids[j]), int(scores[q, j])) for k, j in enumerate(best)}
    df = vector_frame(spark, [*ids, 3000, 3010], [*v, None, [float("nan")] * 8])
    assert {tuple(r) for r in vector_search.top_k_vectors(df, every=10).collect()} == want
    few = vector_frame(spark, [0, 1], [[1.0], [2.0]])
    assert [tuple(r) for r in vector_search.top_k_vectors(few).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert vector_search.top_k_vectors(few.limit(0)).count() == 0


def test_search_opens_few_nodes_and_prunes_subtrees(monkeypatch):
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(40, 6)) * 100
    points = np.floor(np.repeat(centres, 100, axis=0) + rnd.normal(size=(4000, 6)))
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    tree, ids = vector_search.build_tree(points), np.arange(4000)
    bounded = []
    whole = vector_search.Tree.bounds
    monkeypatch.setattr(vector_search.Tree, "bounds", lambda self, first, last, *q: bounded.extend(range(first, last)) or whole(self, first, last, *q))
    for query in (17, 2040, 3999):
        bounded.clear()
        found, scores = vector_search.search_tree(tree, points, ids, points[query], query, 10, -np.inf)
        exact = points @ points[query]
        want = [j for j in np.lexsort((ids, -exact)) if j != query][:10]
        assert found.tolist() == want and scores.tolist() == exact[want].tolist()
        inner_left_out = [n for n, child in enumerate(tree.children) if child >= 0 and child not in bounded]
        assert len(bounded) == len(set(bounded)) < len(tree.children) / 3 and inner_left_out


def test_warc_round_trip(spark):
    long = "<p>" + "same page ü " * 30
    html = {3: long, 1: long, 2: "short", 4: "short", 5: None, 6: "", 7: "x" * 200_000, 8: long + "!", 9: long}
    html |= {i: f"<html><body>page {i} {'lorem ipsum ' * (i % 9)}</body></html>" for i in range(100, 260)}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.test/{i}\r\nx: ü", h, "x") for i, h in html.items()], "page_id long, url string, html string, digest string")
    path = new_run_dir(spark, "warc-test")
    warc.write_warc(pages, path)
    got = {r.page_id: r for r in warc.read_warc(spark, path, with_payload=True).collect()}
    assert got.keys() == html.keys()
    for i, h in html.items():
        payload = (h or "").encode()
        first = min(j for j, other in html.items() if (other or "") == (h or ""))
        refers_to = first if len(payload) >= 100 and first != i else None
        r = got[i]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha256(payload).hexdigest(), refers_to)
        assert (r.record_type, r.payload) == (("response", payload) if refers_to is None else ("revisit", None))


def test_warc_reader_refuses_damage():
    record = warc._record(1, "http://a.test", b"payload", None, "1970-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"payload"
    for damaged in (record[:-1], record.replace(b"payload\r", b"payloaD\r"), record.replace(b"WARC/1.1", b"WARC/9")):  # made up for the test
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
