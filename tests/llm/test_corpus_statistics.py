"""Filter audit, collocations and quality rules against brute-force versions, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import collocations, filter_audit, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    """(doc_id, text, lang) rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(*r, 1, "x", None, 2) for r in rows], "doc_id long, text string, lang string, n int, part string, code string, f int")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(8)
    vocabulary = ["sun", "Rain", "wéter", "of", "the", "a", "%", "UP", "b|c"] + [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n ", "one", "x " * 900, "." * 50, "a\n\na\nb b\nb b \nb b", "日本語 テキスト\x0bé", "w1 w2 w3 w4 w5 w6 w7 w8 z " * 3]
    for _ in range(120):
        length = rnd.choice([3, 30, 150, 210, 260])
        words = rnd.choices(vocabulary, [60, 20, 20, 90, 90, 60, rnd.choice([0, 0, 5]), 1, 0.1] + [1] * 300, k=length)
        texts.append("".join(w + rnd.choice([" "] * 12 + [", ", ".\n", "  ", "\t"]) for w in words))
    texts += rnd.sample(texts, 40) + texts[:4]
    return [(None if i % 50 == 7 else 1000 - i, t, rnd.choice(["en", "en", "de", "", None])) for i, t in enumerate(texts)]


def test_filter_audit_matches_running_every_order(spark, rows):
    labels = {i: (i % 3 == 0, i % 7 == 0) for i, _, _ in rows if i is not None and i % 2}
    marks = [(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1), (8, None, None)]
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and smallest[text] < i}
        parts[lang or ""].append(({f for f in fails if fails[f]}, *labels.get(i, (False, False))))
    want, total = {}, Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                out, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                fail = [d for d in docs if f in d[0]]
                want[part, "".join(order), step, f] = [len(left), len(out), len(fail) - len(out), sum(d[0] == {f} for d in docs), sum(d[1] for d in out), sum(d[2] for d in out)]
                total[part, f] += len(out)
    df = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failing_documents(frame(spark, rows), df)).collect()
    assert {tuple(r[:4]): list(r[4:]) for r in got} == {k: [*v, total[k[0], k[3]]] for k, v in want.items()}
    assert len(got) == 600 * len(parts)
    assert filter_audit.audit_orders(filter_audit.failing_documents(frame(spark, []), df)).count() == 0


def _phrases(rows, max_words, min_count, top):
    """The same rows as a list per language, by plain counting."""
    found = []
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und" if lang is None else lang] += len(words)
            for k in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n, kept = sizes[lang], []
        candidates = {p for p in f if len(p) > 1 and f[p] >= min_count}
        covered = {p[i : i + k] for p in candidates for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i : i + k]]}
        for p in candidates - covered:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_plain_counting(spark, rows, monkeypatch, top):
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 20_000)  # several buckets
    found = collocations.collocations(frame(spark, rows * 2).repartition(3), min_count=9, top=top)
    want = _phrases(rows * 2, 5, 9, top)
    assert sorted(map(tuple, found.collect())) == want
    assert any(len(r[2].split()) > 3 for r in want) or top == 7


def test_collocations_of_no_documents(spark):
    assert collocations.collocations(frame(spark, [(1, None, "en"), (2, "", None)])).count() == 0
    assert collocations.collocations(frame(spark, [])).count() == 0


def test_exact_scores_beyond_64_bits(spark):
    a, n, left, right = 10**14 + 7, 10**17 + 3, 3 * 10**14 + 1, 2 * 10**14 + 9
    df = spark.createDataFrame([(a, n, [left, a], [right, a])], "f long, n long, firsts array<long>, lasts array<long>")
    assert df.select(collocations.weakest_cut(2)["score"]).first()[0] == 1000 * a * n // (left * right)


@pytest.mark.parametrize("tile", [4, 1024])
def test_pairs_are_counted_alike_in_dense_and_thin_tiles(monkeypatch, tile):
    monkeypatch.setattr(collocations, "TILE", tile)
    rng = np.random.default_rng(3)
    a, b = (rng.zipf(1.3, 5000).clip(1, 3000) - 1 for _ in range(2))
    ids = rng.permutation(3000)
    at, n, which = collocations.count_pairs(a, b, ids)
    found = list(zip(a[at].tolist(), b[at].tolist()))
    assert dict(zip(found, n.tolist())) == Counter(zip(a.tolist(), b.tolist())) and len(found) == len(set(found))
    assert (a[at][which] == a).all() and (b[at][which] == b).all()


@pytest.mark.parametrize("values", [[], [0], [255, 0, 3], [70_000, 1], [2**40, 5, 0]])
def test_packed_numbers_come_back(values):
    assert collocations.unpack(collocations.pack(np.array(values, np.int64))).tolist() == values


def test_base_measures_match_plain_counting(rows):
    texts = [t for _, t, _ in rows]
    for sliced in (pa.array(texts), pa.array(["cut off", *texts]).slice(1), pa.array([], pa.string())):
        got = quality_rules.base_measures(sliced)
        for i, text in enumerate(sliced.to_pylist()):
            words = WORD.findall(text or "")
            windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
            often = Counter(windows)
            covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(8)}
            lines = [line for line in (text or "").split("\n") if WORD.search(line)]
            want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]
            assert [int(got[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == want, text


def test_likeness_is_the_mean_log_ratio_whatever_the_batches(spark):
    ratios = np.arange(1 << quality_rules.BUCKET_BITS)
    text = "Größe ab"
    raw = text.encode()
    bucket = lambda i: (int.from_bytes(raw[i : i + 4], "little") * 0x9E3779B1) % 2**32 >> 16
    want = np.mean([ratios[bucket(i)] for i in range(len(raw) - 3)]) / quality_rules.UNIT
    got = quality_rules.Likeness(ratios).score(pa.array(["abc", text, None, text + text, text, ""]))
    assert got[1] == got[4] == want and got[0] == got[2] == got[5] == 0


def test_quality_rules_learn_from_labels(spark, rows):
    rnd = random.Random(1)
    prose = lambda: " ".join(rnd.choice(["river", "stone", "cloud", "field"]) + rnd.choice("aeiou") for _ in range(40))
    docs = [(i, prose(), "en") for i in range(60)] + [(100 + i, prose().upper().replace(" ", "!! "), "en") for i in range(20)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _, _ in docs if i % 2] + [(None, 1), (5000, 0), (2, None)], "doc_id long, quality int")
    df = frame(spark, [*docs, (300, None, None), (None, "", "en"), (301, "river stone " * 300, "en")])
    likeness = quality_rules.learn_likeness(df, quality_rules.labelled_quality(df, labels))
    got = {r.doc_id: r for r in quality_rules.judge_quality(df, likeness).collect()}
    assert {i for i, r in got.items() if r.kept} == set(range(60))
    assert {i for i, r in got.items() if r.base_failed} == {300, None, 301}
    unlabelled = quality_rules.learn_likeness(df, quality_rules.labelled_quality(df, labels.limit(0)))
    assert all(r.kept != r.base_failed for r in quality_rules.judge_quality(df, unlabelled).collect())


def test_every_labelled_document_moves_the_threshold(spark):
    # made-up texts: 9,000 good ones and as many bad ones, more than a bounded choice of them would hold
    docs = spark.range(18_000).selectExpr("id AS doc_id", "repeat(if(id < 9000, concat('river', id, ' stone '), concat('WIN', id, '!! CASH ')), 2) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 9000) AS quality")
    assert quality_rules.labelled_quality(docs, labels).count() == 18_000
    steps, good, bad = np.array([-3, 2, 7]), np.array([1, 0, 500]), np.array([400, 100, 1])
    assert quality_rules.best_cut(steps, good, bad) * quality_rules.STEPS == 5
    assert quality_rules.best_cut(steps, good, 0 * bad) == -np.inf


def _shuffled_rows(df):
    """Rows that the shuffles of a frame's last run wrote, the most in one of them."""
    nodes, most = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            most = max(most, node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return most


def test_trusted_texts_are_counted_where_they_are_read(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i} of the made-up ones {i * i}") for i in range(400)] + [(7, "the same id again"), (None, "no id")], "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(0, 400, 3)] + [(9,), (9,), (5000,)], "doc_id long")
    want = quality_rules.bucket_counts(docs.join(good, "doc_id"))
    moved, count = [], quality_rules.bucket_counts

    def counted(df):
        df = df.select("*")
        df.collect()
        moved.append(_shuffled_rows(df))
        return count(df)

    monkeypatch.setattr(quality_rules, "bucket_counts", counted)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert (quality_rules.trusted_counts(docs, good) == want).all()
        assert moved[0] < 402  # the filter's own rows, not all texts
        monkeypatch.setattr("tallyhouse.llm.tables.FILTER_WORDS", 2)  # so full that it lets most other ids pass
        assert (quality_rules.trusted_counts(docs, good) == want).all()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
