"""Text operators against brute-force versions and exact round trips, on small made-up rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import language, line_dedup, ngram_join, packing, piece_sampling, rans, token_files, toxicity
from tallyhouse.llm.tables import tokenizer_file
from tallyhouse.llm.tokens import TextEncoder, lasting_encoder
from tallyhouse.session import new_run_dir

DOCS = "doc_id long, text string, source string, first string, part string, key string"


def docs_frame(spark, rows):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, s, "x", None, "y") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7)))
    base = [" ".join(word() for _ in range(rnd.choice([1, 3, 30, 60]))) for _ in range(25)]
    edited = []
    for text in base * 4:
        words = text.split()
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = word()
        edited.append(" ".join(words))
    odd = [None, "", " \t\n", "one two", "One  TWO\n", "é J̌ ok", "<|endoftext|> x", "x" * 5000, "Hello, World. It's 42!", "▁ 日本語 😀\x00 end ", "KAPALI İ. İ, AİLESİ.", "İ"]
    return base + edited + odd + odd


def test_text_encoder_equals_the_tokenizer(texts):
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"), max_words=50)
    for _ in range(2):
        ids, lengths = encoder.encode(pa.array(texts))
        want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert lengths.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]
    assert not TextEncoder(tokenizer_file("byte_bpe_50k.json")).by_words


def test_later_tasks_know_the_words_of_earlier_ones():
    path = tokenizer_file("word_bpe_49k.json")
    first, _ = lasting_encoder(path).encode(pa.array(["made up words"]))
    later = lasting_encoder(path)
    assert {"made", "up", "words"} <= set(later.number)
    assert later.encode(pa.array(["made up words"]))[0].tolist() == first.tolist()


def test_words_of_letters_are_encoded_together(monkeypatch):
    encoder, asked = TextEncoder(tokenizer_file("word_bpe_49k.json")), []
    plain = encoder._plain
    monkeypatch.setattr(encoder, "_plain", lambda texts: asked.extend(texts) or plain(texts))
    text = " ".join(a + b + c for a in "bcdfg" for b in "aeiouéß" for c in "lmnrst")  # made-up words
    assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(asked) <= len(text.split()) / 10


def test_words_with_one_hash_keep_their_own_ids(monkeypatch, texts):
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"), max_words=50)
    monkeypatch.setattr("pandas.util.hash_array", lambda words, **_: np.zeros(len(words), np.uint64))
    for _ in range(2):
        want = [i for t in texts for i in encoder.tokenizer.encode(t or "", add_special_tokens=False).ids]
        assert encoder.encode(pa.array(texts))[0].tolist() == want


def _sets(texts, size):
    out = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


@pytest.mark.parametrize("block", [1000, 3])  # columns of more documents are split
def test_ngram_components_match_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    ids = random.Random(1).sample(range(1000), len(texts))
    sets = dict(zip(ids, _sets(texts, 4)))
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    df = docs_frame(spark, [*zip(ids, texts, [None] * len(ids)), (None, "one two", None)])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(df, 4, 85).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in ids}
    assert ngram_join.ngram_components(df.limit(0)).count() == 0


def test_ngram_links_of_all_texts_under_one_id(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    df = docs_frame(spark, [(1, a, None), (2, b + " more", None), (3, a, None), (3, b, None), (4, "x", None)])
    assert {r.doc_id: r.component_id for r in ngram_join.ngram_components(df).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_ngram_columns_are_shuffled_as_plain_short_rows(spark, texts, monkeypatch):
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return df

    monkeypatch.setattr(ngram_join, "written", noted)
    rows = spark.createDataFrame([(1, 0, 5, 9, 7), (1, 0, 6, 9, 8), (2, 0, 5, 9, 7)], "column long, part int, doc_id long, n long, usual int")
    shared, pairs = ngram_join.star_pairs(rows)
    assert sorted(map(tuple, shared.collect())) == [(1, 5, 9), (1, 6, 9)]
    assert list(map(tuple, pairs.collect())) == [(5, 9, 6, 9)]
    assert "Exchange" in plans["heads"] and "struct(" not in plans["heads"]


def test_ngram_counts_take_little_room():
    counts = np.random.default_rng(3).poisson(0.5, 1 << 16)
    counts[7] = (1 << 31) - 1
    packed = ngram_join.packed_counts(counts)
    assert ngram_join.unpacked_counts(packed).tolist() == counts.tolist()
    assert len(packed) < 0.7 * len(zlib.compress(counts.astype("<i4").tobytes(), 1))


def test_packing_is_whole_and_tight(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join("ab"[rnd.random() < 0.5] for _ in range(rnd.randint(0, 90))), None) for i in range(400)] + [(7, None, None), (None, "a b", None)]
    pieces = packing.document_pieces(docs_frame(spark, rows), tokenizer_file("word_bpe_49k.json"), 64, with_ids=True)
    packed = packing.pack_pieces(pieces, 64, group_size=150).collect()
    bins = {}
    for r in packed:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert sum(r.length for r in packed) == sum(len((t or "").split()) + 1 for _, t, _ in rows)
    assert len(bins) <= -(-sum(r.length for r in packed) // 64) + 4  # less than one more for each group
    sequences = packing.packed_sequences(packing.pack_pieces(pieces, 64)).collect()
    assert sum(len(s.ids) for s in sequences) == sum(r.length for r in packed)


def test_islands_save_a_sequence_that_best_fit_needs():
    lengths = [23, 15, 30, 20, 42, 24, 55, 34, 37, 43, 20, 57]
    order = sorted(range(len(lengths)), key=lambda p: -lengths[p])
    least = -(-sum(lengths) // 100)
    assert len(packing.best_fit([], order, lengths, 100)) == least + 1
    first = [packing.evolve(lengths, 100, seed) for seed in (0, 1)]
    assert min(map(len, first)) == least + 1  # it takes the exchange between islands
    best = packing.evolve(lengths, 100, 2, elites=first)
    assert len(best) == least and sorted(p for s in best for p in s) == list(range(len(lengths)))
    assert all(sum(lengths[p] for p in s) <= 100 for s in best)


def test_pieces_keep_columns_that_share_names_with_the_packing(spark):
    pieces = spark.createDataFrame([(5, 1, 2, "a", 3), (4, 1, 2, "b", 3)], "length long, _row int, _group int, island string, offset int")
    got = sorted(packing.pack_pieces(pieces, 10).select("length", "_row", "_group", "island", "offset").collect())
    assert [tuple(r) for r in got] == [(4, 1, 2, "b", 5), (5, 1, 2, "a", 0)]


def test_crossover_improves_packings():
    lengths = [6, 4, 7, 3, 5, 5, 8, 2]
    worse = [[0], [1, 4], [2], [3, 5], [6], [7]]
    best = packing.evolve(lengths, 10, 1, elites=[worse, [[0, 1], [2, 3], [4], [5], [6, 7]]])
    assert sorted(p for s in best for p in s) == list(range(8)) and len(best) == 4


def test_rans_round_trip_checkpoints_and_damage():
    rnd = np.random.default_rng(0)
    ids = rnd.zipf(1.2, 50_000).clip(0, 40_000).astype(np.uint32)
    table = rans.FrequencyTable(np.bincount(ids))
    for n in (1, 3, 64, 65, 50_000):
        assert (rans.decode(rans.encode(ids[:n], table, 64, 16), table) == ids[:n]).all()
    block = rans.encode(ids, table, 64, 100)
    assert (rans.decode(block, table, 3, 5) == ids[3 * 6400 : 5 * 6400]).all()
    damaged = bytearray(block)
    damaged[-9] ^= 1  # made up for the test
    with pytest.raises(ValueError):
        rans.decode(bytes(damaged), table)


def test_token_files_round_trip(spark, texts):
    path = new_run_dir(spark, "token-test")
    ids = random.Random(3).sample(range(-500, 500), len(texts))
    token_files.write_token_files(docs_frame(spark, zip(ids, texts, texts)), path, tokenizer_file("word_bpe_49k.json"), block_ids=300)
    got = token_files.read_token_files(spark, path, with_ids=True).orderBy("doc_id").collect()
    encoder, start = TextEncoder(tokenizer_file("word_bpe_49k.json")).tokenizer, 0
    for row, (i, text) in zip(got, sorted(zip(ids, texts)), strict=True):
        want = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (i, start, len(want), want)
        start += len(want)


def test_token_files_of_no_documents(spark):
    path = new_run_dir(spark, "token-test")
    token_files.write_token_files(docs_frame(spark, []), path, tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_sampled_pieces_decode_and_repeat(spark, texts):
    df = docs_frame(spark, zip(range(len(texts)), texts, texts))
    model = tokenizer_file("piece_bpe_32k.model")
    one = {r.doc_id: r for r in piece_sampling.sample_pieces(df, model, seed=1).collect()}
    again = {r.doc_id: r.ids for r in piece_sampling.sample_pieces(df.repartition(5), model, seed=1).collect()}
    other = {r.doc_id: r.ids for r in piece_sampling.sample_pieces(df, model, seed=2).collect()}
    assert all(r.lossless for r in one.values())
    assert {i: r.ids for i, r in one.items()} == again != other


def test_widespread_lines_go_and_copies_stay_whole(spark):
    rows = [(i, f"own text number {i} of this page\nAll  Rights reserved\nmore of {i}", f"s{i % 12}") for i in range(40)]
    rows += [(100 + i, "a copied page\nwith two lines", f"s{i}") for i in range(12)]
    rows += [(200, "rare\nseen twice", "s1"), (201, "rare\nother", "s2"), (202, None, "s1"), (203, "", None), (None, "All rights reserved\nno id here at all", "s3")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_widespread_lines(docs_frame(spark, rows)).collect()}
    for i, text, _ in rows:
        want = (text.replace("\nAll  Rights reserved", ""), 1) if i is not None and i < 100 else (text, 0)
        assert got[i] == want


def test_widespread_lines_leave_columns_with_any_name(spark):
    rows = [(i, f"own {i}\na notice on all sites", f"s{i}", 1, 2, 3, 4) for i in range(6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _wide int, _cut int, _keys int, _kept int")
    assert sorted(map(tuple, line_dedup.remove_widespread_lines(df).collect())) == [(i, f"own {i}", f"s{i}", 1, 2, 3, 4, 1) for i in range(6)]


def test_pieces_are_drawn_as_often_as_their_probability():
    """Against all ways to cut a short word, listed one by one."""
    sampler = piece_sampling.PieceSampler(tokenizer_file("piece_bpe_32k.model"))
    word, n = " there", 20_000
    id_of = {b.decode("utf-8", "replace"): i for i, b in enumerate(sampler.bytes_of) if b and i not in set(sampler.byte_id.tolist())}

    def ways(rest):
        if not rest:
            yield (), 0.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in id_of:
                for tail, cost in ways(rest[k:]):
                    yield (id_of[rest[:k]], *tail), cost + sampler.cost[id_of[rest[:k]]]

    chance = {ids: np.exp(-cost) for ids, cost in ways(word)}
    total = sum(chance.values())
    ids, ends = sampler.sample(pa.array([word[1:]] * n), np.arange(n), 1)
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:]))
    assert set(drawn) <= set(chance)
    for way, p in chance.items():
        p /= total
        assert abs(drawn[way] / n - p) <= 5 * (p * (1 - p) / n) ** 0.5 + 1e-4


def test_pieces_cross_every_place_of_a_long_word():
    sampler = piece_sampling.PieceSampler(tokenizer_file("piece_bpe_32k.model"))
    word = "internationalization" * 7
    ids, ends = sampler.sample(pa.array([word] * 400), np.arange(400), 3)
    edges = Counter()
    for a, b in zip(ends[:-1], ends[1:]):
        edges.update(np.cumsum([len(sampler.bytes_of[i]) for i in ids[a:b].tolist()])[:-1].tolist())
    assert max(edges.values()) < 400


def test_widespread_lines_go_from_short_pages_too(spark):
    notice = "this long notice stands on the pages of every site\nand goes on for one more line"
    rows = [(i, f"own {i}\n{notice}", f"s{i}") for i in range(12)] + [(50, notice, "s1")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_widespread_lines(docs_frame(spark, rows)).collect()}
    assert got == {i: (f"own {i}", 2) for i in range(12)} | {50: (notice, 0)}


def test_notices_on_few_sites_go_and_ordinary_lines_stay(spark, data_root):
    rows = [(i, f"own text {i}\nAll rights reserved", f"s{i}") for i in range(4)]
    ordinary = [(10 + i, f"Thank you.\nanother text {i}", f"s{i}") for i in range(9)]  # two words, by chance
    ordinary += [(20 + i, "a page of some length\ncopied by its readers" + "\nwith a remark" * (i == 4), f"s{i}") for i in range(5)]
    got = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(docs_frame(spark, rows + ordinary)).collect()}
    assert got == {i: f"own text {i}" for i in range(4)} | {i: text for i, text, _ in ordinary}

    notices = ["released under the mit license.", "gnu general public license, version 3.", "licensed under cc by-nc 4.0.", "apache license, version 2.0.", "all rights reserved."]
    left = line_dedup.remove_widespread_lines_job(spark, f"{data_root}/sf0.01").select(F.explode(F.split(F.lower("text"), "\n")).alias("line"))
    assert left.where(F.trim("line").rlike("^(this work is )?(licensed under the )?(" + "|".join(re.escape(n) for n in notices) + ")$")).count() == 0


def test_toxicity_learns_beginnings_and_sees_through_disguise(spark):
    rnd = random.Random(4)
    plain = lambda: " ".join(rnd.choice(["sun", "rain", "wind", "cloud", "river"]) + str(rnd.randrange(10**6, 10**9)) for _ in range(20))
    # made-up insults for the test
    rows = [(plain() + rnd.choice([" blorkish", " blorking", " blorks"]), 1) for _ in range(40)] + [(plain(), 0) for _ in range(200)] + [(None, 1), ("", None)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(" blorking".startswith(p) for p in lexicon.weights)
    assert lexicon.score("you Вl0rk, today") > 0.3 > max(lexicon.score(t) for t in ("a nice day", "", None))
    lexicon.exceptions, lexicon.automaton = (" blork the kind",), None
    assert lexicon.score("meet blork the kind one") < 0.3
    got = toxicity.score_toxicity(docs_frame(spark, [(1, "blorks", "a"), (None, None, None)]), lexicon).collect()
    assert {(r.doc_id, r.predicted) for r in got} == {(1, 1), (None, 0)}


def test_every_disguised_letter_is_seen_through():
    small = zip("abcdefghijklmnopqrstuvwxyz", "аьсԁеքցһіјкӏмոорԛгѕтսѵԝхуᴢ", strict=True)
    capital = zip("abcehijkmnopstxyz", "АВСЕНІЈКМΝОРЅТХΥΖ", strict=True)
    for latin, other in [*small, *capital]:
        lexicon = toxicity.Lexicon({f" blor{latin}k": 5.0})  # made-up insults for the test
        assert lexicon.density(f"you blor{other}k") > 0, latin


def test_toxicity_on_held_out_documents(spark, data_root):
    scored = toxicity.toxicity_job(spark, f"{data_root}/sf0.1").where("held_out").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in scored.where("toxic is not null").groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.9 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) <= 0.02 * n[0, 0]


def test_language_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = language.language_job(spark, folder).where("held_out").join(known, "doc_id").where("lang is not null")
    assert held_out.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97
    model = language.learn_languages(spark.createDataFrame([("the sea the land the sky", "en"), ("der see der wald der berg", "de")], "text string, lang string"), 1)
    assert model.predict(pa.array(["the", "DER", "12 !", None, "", "sky berg der"]))[0] == ["en", "de", "und", "und", "und", "de"]
    lang, score, familiar = model.predict(pa.array(["Сегодня тепло", "日本語", "the sky"]))  # a learned language, but marked as unfamiliar
    assert set(lang) <= {"en", "de"} and familiar.tolist() == [False, False, True] and (score > 0).all()


def test_language_stage_drops_what_the_model_does_not_know(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    # made up for the test
    unlearned = [(-1, "Сегодня в городе тихо и тепло.", None), (-2, "今天的天气很好", None), (-3, "12 !", None), (-4, None, None)]
    kept = corpus_pipeline.drop_unknown_language(spark, docs.union(spark.createDataFrame(unlearned, docs.schema)), folder)
    assert kept.where("doc_id < 0").count() == 0
    assert docs.where("lang is not null").join(kept, "doc_id", "left_anti").count() == 0


def test_all_of_a_long_word_tells_its_language():
    pieces = {"aaaa": np.log([0.9, 0.1]), "bbbb": np.log([0.1, 0.9])}
    assert language.LanguageModel(["x", "y"], {}, pieces).predict(pa.array(["a" * 70 + "b" * 200]))[0] == ["y"]
