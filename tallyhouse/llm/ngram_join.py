"""Documents linked by the Jaccard similarity of their word n-grams.

Think of the documents as rows and the n-grams as columns of a sparse matrix;
its product with its own transpose counts the n-grams two documents share.
Only entries that can reach the wanted similarity are worth computing:

1. *Profiles.* One pass gives every document its set size and a fingerprint,
   and counts how common each hashed column is. Documents with equal sets are
   linked to the first of them, which stands for them from then on.
2. *Heads.* Two sets of similarity t share at least t times either size, so
   they must share k columns among the rarest (1 - t) * size + k of each. Only
   these head columns are multiplied, and pairs that share fewer than k of
   them are discarded. k is a twentieth of the smaller size, plus one.
3. *Stars.* In each head column every document is paired with the one whose
   n-grams are the most common, which of edited copies is the text they were
   made from. The products of these pairs are counted exactly, block by block:
   a first document's row against up to ``BLOCK`` others. Very common columns
   are split too: each of their parts has a first document of its own, which
   is then paired with the first of the whole column.
4. *Rest.* Documents in one component need no further link between them. What
   remains are pairs of a head column in different components, within the
   sizes' bounds. Each document's set also has a parity map: ``BITS`` bits,
   each flipped by every n-gram that falls on it. Two maps differ in no more
   bits than the sets differ in n-grams, so most pairs of edited texts that
   are too far apart are discarded inside the join, before they become rows.
   The rest are counted in the same way.

Groups of copies thus cost a number of products that grows with the group, not
with its square, and no pair that could join two components is left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shingles import shingle_sets
from tallyhouse.llm.tables import likely_among, read_table, slices
from tallyhouse.operators.components import connected_components
from tallyhouse.session import written

SLOT_BITS = 22  # columns are counted in 2 ** SLOT_BITS slots, a fixed size whatever the corpus
PART_SLOTS = 1 << 16
BLOCK = 1000
COPY_PARTS = 256  # that the documents of one set are split into
K_PART = 20
BITS = 512  # of a parity map
NAME = np.uint64(0xFFFFFFFFFFFF0000)


def parity_maps(sets: list[np.ndarray]) -> pa.Array:
    """One list of BITS / 64 longs per set: bit i tells whether an odd number of its n-grams end in i."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)
    odd = np.bincount(row * BITS + place, minlength=len(sets) * BITS) & 1
    longs = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * (BITS // 64), pa.int32()), pa.array(longs))


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts below 2 ** 31, compressed: all low bytes first, as the higher ones are nearly always 0."""
    return zlib.compress(counts.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, print_a, print_b, parity), and rows (part, counts) with each task's column counts."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        names = ["doc_id", "n_shingles", "print_a", "print_b", "parity", "part", "counts"]
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], size)
            n = np.fromiter(map(len, sets), np.int64, len(sets))
            everything = np.concatenate(sets)
            total += np.bincount((everything >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=1 << SLOT_BITS)
            prints = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (np.sum, np.bitwise_xor.reduce)]
            none = pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), *map(pa.array, prints), parity_maps(sets), *none], names)
        for part in np.unique(np.flatnonzero(total) // PART_SLOTS).tolist():
            counts = packed_counts(total[part * PART_SLOTS : (part + 1) * PART_SLOTS])
            row = [*[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.list_(pa.int64())), pa.array([part], pa.int32()), pa.array([counts], pa.binary())]
            yield pa.RecordBatch.from_arrays(row, names)

    schema = "doc_id long, n_shingles long, print_a long, print_b long, parity array<long>, part int, counts binary"
    return docs.mapInArrow(profile, schema)


def column_counts(counts: DataFrame) -> np.ndarray:
    """The tasks' counts added up over the cluster; the sum has the same fixed size."""

    def add(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PART_SLOTS, np.int64)
        for batch in rows:
            for counts in batch["counts"].to_pylist():
                total += unpacked_counts(counts)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    total = np.zeros(1 << SLOT_BITS, np.int64)
    for row in counts.groupBy("part").applyInArrow(add, "part int, counts binary").collect():
        total[row["part"] * PART_SLOTS : (row["part"] + 1) * PART_SLOTS] = np.frombuffer(row["counts"], "<i8")
    return np.minimum(total, (1 << 31) - 1).astype(np.int32)


def head_columns(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """(doc_id, n, usual, columns): the rarest columns of each document, and how common its columns are on average, in thousandths.

    These are by far the most rows that are shuffled, so they are kept short.
    A column is named by the first 48 bits of its hash: should two share a
    name, the pairs this adds are discarded when they are counted.

    Each column comes with the ``part`` of it that the document is in: 0 for a
    column that stays in one piece, else from 1. A part has about ``BLOCK``
    documents, or as many as a few slots hold by chance in a large corpus.
    Columns of like counts are split alike, so copies of a page stay together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)
    whole = max(BLOCK, 4 * int(common.mean()))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns, parts, n, usual = [], [], [], []
            for s, at in zip(shingle_sets(batch["text"], size), pd.util.hash_array(batch["doc_id"].to_numpy()).tolist()):
                least = -(-percent * len(s) // 100)
                counts = shared.value[(s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                order = np.argsort(counts, kind="stable")
                usual.append(round(1000 * float(np.log1p(counts).mean())) if len(s) else 0)
                head = order[: len(s) - least + 1 + len(s) // K_PART] if len(s) else order
                columns.append(s[head] & NAME)
                splits = 1 << np.ceil(np.log2(np.maximum(counts[head] / whole, 1))).astype(np.int64)
                parts.append(np.where(splits > 1, 1 + (at >> 32) % splits, 0))
                n.append(len(s))
            ends = np.cumsum([0, *map(len, columns)])
            placed = pa.StructArray.from_arrays([pa.array(np.concatenate(columns).view(np.int64)), pa.array(np.concatenate(parts), pa.int32())], ["column", "part"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), placed)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(usual, pa.int32()), lists], ["doc_id", "n", "usual", "columns"])

    return docs.mapInArrow(heads, "doc_id long, n long, usual int, columns array<struct<column: long, part: int>>")


def equal_sets(sizes: DataFrame) -> DataFrame:
    """(doc_id, first): a document with the same set for each text, or the document itself if it is the first one.

    The first of all is reached in two steps at most.
    The documents of one set are split into parts, so that no task gets all copies of a text.
    """
    prints = ["n_shingles", "print_a", "print_b"]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS))
    near = sizes.where("n_shingles > 0").select("doc_id", *prints, F.min("doc_id").over(Window.partitionBy(*prints, part)).alias("first"))
    near = written(near, "copies")
    firsts = near.where("doc_id = first").select("doc_id", F.min("doc_id").over(Window.partitionBy(*prints)).alias("first"))
    return near.where("doc_id > first").select("doc_id", "first").unionByName(firsts)


def star_pairs(columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(column, doc_id, n) of columns that may have several documents, and (doc_id, n, first, first_n) pairs, one per column they share."""
    # of equally common documents the smallest doc_id leads, which of copies is the one kept
    leading = [F.desc("usual"), F.asc("doc_id"), F.desc("n")]
    everyone = Window.unboundedPreceding, Window.unboundedFollowing
    group = Window.partitionBy("column", "part").orderBy(*leading).rowsBetween(*everyone)
    whole = Window.partitionBy("column").orderBy(*leading).rowsBetween(*everyone)
    # only plain columns in the windows: what they compute from others would be shuffled as well
    first = lambda w: [F.first("doc_id").over(w).alias("first"), F.first("n").over(w).alias("first_n")]
    marked = columns.select("*", *first(group), (F.min("doc_id").over(group) < F.max("doc_id").over(group)).alias("met"))
    shared = written(marked.where("met or part > 0").drop("met"), "heads")
    firsts = shared.where("part > 0 and doc_id = first").select("doc_id", "n", *first(whole))
    pairs = shared.select("doc_id", "n", "first", "first_n").unionByName(firsts).where("doc_id <> first")
    return shared.select("column", "doc_id", "n"), pairs


def linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (doc_id, first) ``pairs`` whose sets are similar enough, counted exactly.

    Rows go to blocks: one ``first`` and at most about ``BLOCK`` of its
    partners, so a document with very many partners is split over tasks.
    """
    sizes = pairs.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    partners = pairs.join(sizes, "first").select(
        "doc_id", "first", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), F.lit(1).alias("partner")
    )
    firsts = sizes.select(
        F.col("first").alias("doc_id"), "first", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("partner")
    )
    wanted = written(partners.unionByName(firsts), "pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            packed = pa.array([s.tobytes() for s in shingle_sets(batch["text"], size)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "first", "block", "partner")), packed], ["doc_id", "first", "block", "partner", "shingles"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted, each block's first document before its partners."""
        at, against = None, []
        for batch in batches:
            found = []
            for doc, first, block, partner, raw in zip(*(batch[c].to_pylist() for c in ("doc_id", "first", "block", "partner", "shingles"))):
                s = np.frombuffer(raw, np.uint64)
                if (first, block) != at:
                    at, against = (first, block), []
                if not partner:
                    against.append(s)
                    continue
                for a in against:  # more than one only where rows repeat a doc_id
                    if 100 * min(len(a), len(s)) < percent * max(len(a), len(s)):
                        continue
                    place = np.searchsorted(a, s)
                    both = int(np.count_nonzero(a[np.minimum(place, len(a) - 1)] == s))
                    if 100 * both >= percent * (len(a) + len(s) - both):
                        found.append((doc, first))
                        break
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["doc_id", "first"])

    rows = likely_among(docs, wanted).join(wanted, "doc_id").mapInArrow(sets, "doc_id long, first long, block int, partner int, shingles binary")
    ordered = rows.repartition("first", "block").sortWithinPartitions("first", "block", "partner")
    return written(ordered.mapInArrow(multiply, "doc_id long, first long"), "links")


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents joined by links of at least ``percent`` per cent similarity.

    ``component_id`` is the smallest doc_id that links lead to. Texts without
    words, null ones too, link with nothing. Rows that repeat a doc_id count
    as one document that links with whatever any of them links with; rows
    without one are left out. Only doc_id and text are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    found = written(profiles(docs, size), "profiles")
    sizes = found.where("part is null")
    equal = written(equal_sets(sizes), "equal")
    done = written(equal.groupBy("doc_id").agg(F.expr("every(doc_id > first)").alias("copied")).where("copied").select("doc_id"), "done")

    heads = head_columns(docs, size, percent, column_counts(found.where("part is not null")))
    # copies go after the pairing, when rows are few and short; as first documents they lead to the same component
    shared, pairs = star_pairs(heads.select("doc_id", "n", "usual", F.inline("columns")))

    near = f"100 * least({{0}}, {{1}}) >= {percent} * greatest({{0}}, {{1}})"
    enough = F.col("shared") > F.floor(F.col("n") / K_PART)
    stars = pairs.where(near.format("n", "first_n")).groupBy("doc_id", "first").agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("n", "first_n")).alias("n"))
    stars = written(stars.where(enough).select("doc_id", "first").join(done, "doc_id", "left_anti"), "stars")
    links = linked(docs, stars, size, percent)

    groups = connected_components(links.unionByName(equal.where("doc_id > first"))).withColumnRenamed("node", "doc_id")
    labelled = shared.join(done, "doc_id", "left_anti").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    column = Window.partitionBy("column")
    mixed = labelled.withColumn("mixed", F.min("component").over(column) < F.max("component").over(column)).where("mixed")
    parity = sizes.select("doc_id", F.col("n_shingles").alias("n"), "parity")
    open_ = written(mixed.join(parity, ["doc_id", "n"]).select("column", "doc_id", "n", "component", "parity"), "open")
    a, b = open_.alias("a"), open_.alias("b")
    apart = " + ".join(f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(BITS // 64))
    rest = (
        a.join(b, (F.col("a.column") == F.col("b.column")) & (F.col("a.component") < F.col("b.component")))
        .where(near.format("a.n", "b.n"))
        .where(f"{100 + percent} * ({apart}) <= {100 - percent} * (a.n + b.n)")
        .groupBy(F.greatest("a.doc_id", "b.doc_id").alias("doc_id"), F.least("a.doc_id", "b.doc_id").alias("first"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("a.n", "b.n")).alias("n"))
        .where(enough)
        .join(stars, ["doc_id", "first"], "left_anti")  # counted already
        .select("doc_id", "first")
    )
    more = linked(docs, rest, size, percent)

    joined = groups.select("doc_id", F.col("component").alias("first")).unionByName(more)
    components = connected_components(joined).withColumnRenamed("node", "doc_id")
    each = sizes.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return each.join(components, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def ngram_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose distinct 4-word shingles agree to 85 per cent or more."""
    return ngram_components(read_table(spark, source_dir, "documents"), size=4, percent=85)
