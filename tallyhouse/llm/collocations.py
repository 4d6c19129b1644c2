"""Phrases of two to five words whose words attract each other, per language.

Texts are coded in chunks: for each place, a chunk holds the number of the word
there, and beside that its distinct words with counts. The words are dealt into
buckets by hash. A bucket adds up the counts of all chunks, gives the frequent
words ids, low ones to the most frequent, and sends each chunk the ids of its
own words only.

A chunk then counts pairs of neighbours by direct address: the ids of frequent
words are small, so their pairs fall into a few square tiles that one dense
array counts; pairs in thinly filled tiles are sorted instead. The pairs go to
buckets in their turn, frequent ones are ranked anew and take the place of
words, so that pairs of overlapping pairs are phrases of three words, and so on.
A phrase of k + 1 words is frequent only if its first and its last k words are,
so nothing is lost on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table, slices
from tallyhouse.session import written

#: Where a text is cut into pieces; phrases don't reach across.
PIECE_END = r"[.,;:!?\x0A-\x0D]+"
#: Side of a tile: this many ids by this many.
TILE = 1024
#: A tile is counted densely when it has at least one pair for so many cells.
CELLS_PER_PAIR = 16
#: Text whose words, or pairs of words, meet in one bucket.
BUCKET_BYTES = 32 << 20


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 up, compressed: all lowest bytes first, then all second ones, as high bytes are much alike."""
    width = np.min_scalar_type(int(values.max(initial=0)))
    planes = values.astype(width).view(np.uint8).reshape(-1, width.itemsize).T
    return width.char.encode() + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(raw: bytes) -> np.ndarray:
    width = np.dtype(raw[:1].decode())
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw[1:]), np.uint8).reshape(width.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(width).ravel().astype(np.int64)


def unpack_all(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All rows' numbers one after the other, and how many each row has."""
    found = [unpack(raw) for raw in column.to_pylist()]
    return np.concatenate([np.empty(0, np.int64), *found]), np.array([len(x) for x in found], np.int64)


def dealt(bucket: np.ndarray, which: np.ndarray, *within: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]], np.ndarray]:
    """The order of items by bucket and ``within`` it, (bucket, first, end) of each, and ``which`` item is at each place by the new order."""
    order = np.lexsort((*within[::-1], bucket))
    place = np.empty(len(order) + 1, np.int64)
    place[order] = np.arange(len(order))
    place[-1] = -1  # places without an item have number -1
    present, first = np.unique(bucket[order], return_index=True)
    return order, list(zip(present.tolist(), first.tolist(), [*first[1:].tolist(), len(order)])), place[which]


#: What the rows of a coded chunk have in common.
CHUNK = "lang string, chunk long, places binary, words long, bucket int, first long, n binary"


def coded_words(docs: DataFrame, buckets: int) -> DataFrame:
    """Chunks of up to 8 MB of text in one language.

    A chunk has a row with its ``places``, 1 + the number of the word there or
    0 between pieces, and how many ``words`` it has. For each bucket it has a
    row with the words that fall there, numbered from ``first`` on, and how
    often each occurs.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = 0
        for batch in slices(batches, "text"):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"]
                marked = pc.binary_join_element_wise(pc.replace_substring_regex(pc.ascii_lower(texts), PIECE_END, " . "), " .", "")
                coded = pc.ascii_split_whitespace(marked).flatten().dictionary_encode()
                words, which = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
                which = which[pc.not_equal(words, "").to_numpy(zero_copy_only=False)[which]]  # outer white space leaves empty words
                real = pc.invert(pc.is_in(words, pa.array(["", "."]))).to_numpy(zero_copy_only=False)
                which = np.where(real, np.cumsum(real) - 1, -1)[which]
                words = words.filter(pa.array(real))
                counts = np.bincount(which[which >= 0], minlength=len(words))
                hashed = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)
                order, parts, places = dealt(hashed % np.uint64(buckets), which)
                words, counts = words.take(pa.array(order)), counts[order]
                rows = [{"places": pack(places + 1), "words": len(which[which >= 0])}]
                rows += [{"bucket": b, "first": i, "n": pack(counts[i:j]), "word": words[i:j].to_pylist()} for b, i, j in parts]
                yield _table([{"lang": lang, "chunk": chunk} | r for r in rows], schema)
                chunk += 1

    schema = f"{CHUNK}, word array<string>"
    return docs.mapInArrow(code, schema).withColumn("chunk", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("chunk"))


def _table(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))]))


def frequent(coded: DataFrame, buckets: int, min_count: int) -> DataFrame:
    """The items that occur ``min_count`` times: (lang, id, f) with the ``word``, or with the ids ``a`` and ``b`` of a pair.

    Buckets hold like shares of all items, so the r-th most frequent one of
    bucket b gets the id r * buckets + b, which is about its rank overall.
    Further rows (lang, chunk, codes, ids) tell each chunk the ids of its items.
    """
    by_word = "word" in coded.columns
    schema = f"lang string, id long, f long, {'word string' if by_word else 'a long, b long'}, chunk long, codes binary, ids binary"

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        lang, bucket = (k.as_py() for k in key)
        n, sizes = unpack_all(table["n"])
        if by_word:
            names = {"word": pa.concat_arrays([c.flatten() for c in table["word"].chunks])}
            item = names["word"].dictionary_encode().indices.to_numpy()
        else:
            a, b = (unpack_all(table[c])[0] for c in ("a", "b"))
            names = {"a": pa.array(a), "b": pa.array(b)}
            right = pd.factorize(b)[0].astype(np.int64)
            item = pd.factorize(pd.factorize(a)[0] * (right.max() + 1) + right)[0]
        f, at = np.zeros(item.max() + 1, np.int64), np.zeros(item.max() + 1, np.int64)
        np.add.at(f, item, n)
        at[item] = np.arange(len(item))
        often = np.flatnonzero(f >= min_count)
        often = often[np.argsort(-f[often], kind="stable")]
        id_of = np.full(len(f), -1, np.int64)
        id_of[often] = np.arange(len(often)) * buckets + bucket
        items = {"lang": pa.array([lang] * len(often), pa.string()), "id": pa.array(id_of[often]), "f": pa.array(f[often])}
        items |= {c: values.take(pa.array(at[often])) for c, values in names.items()}
        rows, ids, ends = [], id_of[item], np.cumsum(sizes)
        for chunk, first, i, j in zip(table["chunk"].to_pylist(), table["first"].to_pylist(), (ends - sizes).tolist(), ends.tolist()):
            known = np.flatnonzero(ids[i:j] >= 0)
            if len(known):
                rows.append({"lang": lang, "chunk": chunk, "codes": pack(first + known), "ids": pack(ids[i:j][known])})
        told = pa.Table.from_batches([_table(rows, schema)])
        return pa.concat_tables([told, pa.table(items)], promote_options="default")

    return coded.where("bucket is not null").drop("places", "words").groupBy("lang", "bucket").applyInArrow(merge, schema)


def count_pairs(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the distinct pairs (a, b): a place where each stands, how often it occurs, and which one is at each place.

    ``ids`` are the ids of the numbers in ``a`` and ``b``. They start at 0 with
    the most frequent one, which makes low tiles dense.
    """
    tiles = int(ids.max(initial=0)) // TILE + 1
    tile = ids[a] // TILE * tiles + ids[b] // TILE
    present, sizes = np.unique(tile, return_counts=True)
    dense = present[sizes * CELLS_PER_PAIR >= TILE * TILE]
    which = np.empty(len(a), np.int64)
    at, counts, known = [], [], 0
    for t in dense:
        rows = np.flatnonzero(tile == t)
        cell = ids[a[rows]] % TILE * TILE + ids[b[rows]] % TILE
        filled = np.bincount(cell, minlength=TILE * TILE)
        number = np.cumsum(filled > 0) - 1
        which[rows] = known + number[cell]
        place = np.empty(number[-1] + 1, np.int64)
        place[number[cell]] = rows
        at.append(place)
        counts.append(filled[filled > 0])
        known += len(place)
    rows = np.flatnonzero(~np.isin(tile, dense))
    _, place, back, n = np.unique(a[rows] * len(ids) + b[rows], return_index=True, return_inverse=True, return_counts=True)
    which[rows] = known + back
    return np.concatenate([*at, rows[place]]), np.concatenate([*counts, n]), which


def neighbours(coded: DataFrame, found: DataFrame, buckets: int) -> DataFrame:
    """The chunks with pairs of neighbouring frequent items in place of the items; ``a`` and ``b`` have their ids."""
    schema = f"{CHUNK}, a binary, b binary"

    def pair(key: tuple, chunk: pa.Table, known: pa.Table) -> pa.Table:
        if not len(chunk) or not len(known):
            return pa.Table.from_batches([_table([], schema)])
        places = unpack(chunk["places"][0].as_py())  # 0 is for none
        ids = np.full(int(places.max(initial=0)) + 1, -1, np.int64)
        ids[unpack_all(known["codes"])[0] + 1] = unpack_all(known["ids"])[0]
        there = ids[places] >= 0
        both = np.flatnonzero(there[:-1] & there[1:])
        at, n, which = count_pairs(places[both], places[both + 1], ids)
        a, b = ids[places[both[at]]], ids[places[both[at] + 1]]
        mixed = (a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        every = np.full(max(len(places) - 1, 0), -1)
        every[both] = which
        order, parts, places = dealt((mixed >> np.uint64(32)) % np.uint64(buckets), every, a, b)  # sorted ids compress well
        a, b, n = a[order], b[order], n[order]
        rows = [{"places": pack(places + 1)}] + [{"bucket": k, "first": i, "n": pack(n[i:j]), "a": pack(a[i:j]), "b": pack(b[i:j])} for k, i, j in parts]
        head = {"lang": chunk["lang"][0].as_py(), "chunk": key[0].as_py()}
        return pa.Table.from_batches([_table([head | r for r in rows] if parts else [], schema)])

    places = coded.where("places is not null").select("chunk", "lang", "places")
    ids = found.where("codes is not null").select("chunk", "codes", "ids")
    return places.groupBy("chunk").cogroup(ids.groupBy("chunk")).applyInArrow(pair, schema)


def phrase_levels(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, list[DataFrame]]:
    """(lang, n) with the words of each language, and the frequent phrases of one word, of two, and so on.

    A phrase has its text, the word it ends with (``last``), and how often its
    first k and last k words occur (``firsts`` and ``lasts``).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    coded = written(coded_words(docs, buckets), "words")
    totals = coded.where("places is not null").groupBy("lang").agg(F.sum("words").alias("n"))
    found = written(frequent(coded, buckets, min_count), "frequent")
    counts = F.array("f")
    levels = [found.where("f is not null").select("lang", "id", F.col("word").alias("phrase"), F.col("word").alias("last"), "f", counts.alias("firsts"), counts.alias("lasts"))]
    while len(levels) < max_words:
        coded = written(neighbours(coded, found, buckets), "pairs")
        found = written(frequent(coded, buckets, min_count), "frequent")
        head = levels[-1].select("lang", F.col("id").alias("a"), "phrase", "firsts")
        tail = levels[-1].select("lang", F.col("id").alias("b"), "last", "lasts")
        longer = found.where("f is not null").select("lang", "id", "a", "b", "f").join(head, ["lang", "a"]).join(tail, ["lang", "b"])
        grown = [F.concat(c, counts).alias(c) for c in ("firsts", "lasts")]
        levels.append(written(longer.select("lang", "id", "a", "b", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "f", *grown), "phrases"))
    return totals, levels


def weakest_cut(words: int) -> Column:
    """(score, k, l, r) of the cut after k words at which a phrase holds together least.

    Decimals keep the products exact beyond 64 bits.
    """
    whole = lambda c: c.cast("decimal(18,0)")

    def cut(k: int) -> Column:
        left, right = F.element_at("firsts", k), F.element_at("lasts", words - k)
        product = F.lit(1000).cast("decimal(4,0)") * (whole(F.col("f")) * whole(F.col("n"))).cast("decimal(34,0)")
        score = F.call_function("div", product, whole(left) * whole(right))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*map(cut, range(1, words))))


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase occurs ``a`` times. Cut at its weakest place, its parts occur
    ``l`` and ``r`` times, and the score is 1000 * a * n / (l * r) with the
    language's ``n`` words. A phrase that a longer frequent one contains each
    time it occurs is left out.

    Texts are lower-cased in A-Z. A null text is empty, a null language
    ``und``. Repeated rows count each time. Only text and lang are read.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    totals, levels = phrase_levels(docs, max_words, min_count)
    found = []
    for words, phrases in enumerate(levels[1:], 2):
        if words < max_words:
            inner = lambda id_, f: F.when(F.element_at(f, words) == F.col("f"), F.col(id_))
            held = levels[words].select("lang", F.explode(F.array(inner("a", "firsts"), inner("b", "lasts"))).alias("id"))
            phrases = phrases.join(held.where("id is not null"), ["lang", "id"], "left_anti")
        found.append(phrases.join(totals, "lang").withColumn("cut", weakest_cut(words)).select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return everything.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return collocations(read_table(spark, source_dir, "documents"))
