"""Best-fit packing of documents into training sequences by a grouping genetic algorithm.

Documents become token ids; only those longer than a sequence are cut. Pieces
are dealt into groups of a few thousand, and each group is packed by several
islands. An island keeps a small population of packings. Crossover takes whole
well-filled sequences from one packing into another, dissolves the sequences
that hold the same pieces, and best-fits the pieces set free. After a first
run each island's best packing moves on to the next island, which evolves it
together with its own. An island stops as soon as its pieces could not fit in
fewer sequences.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table, set_aside, slices, tokenizer_file
from tallyhouse.llm.tokens import TEXT_BYTES, lasting_encoder
from tallyhouse.session import written

Packing = list[list[int]]


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's tokens and its end mark.

    A null or empty text is just the end mark. Rows that repeat a doc_id give
    their pieces again; a null doc_id is kept as it is.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lasting_encoder(tokenizer, 400_000)
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, lengths = encoder.encode(batch["text"])
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, np.uint32(end_id))
            lengths, ends = lengths + 1, ends + np.arange(1, len(ends) + 1)
            n = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(n)), n)
            piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            size = np.minimum(capacity, lengths[doc] - piece * capacity)
            first = (ends - lengths)[doc] + piece * capacity
            raw = ids.astype("<u4")
            crc = [zlib.crc32(raw[a : a + k]) for a, k in zip(first.tolist(), size.tolist())]
            columns = [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(size), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(packing: Packing, pieces: list[int], lengths: list[int], capacity: int) -> Packing:
    """``packing`` with ``pieces`` added in their order, each where it leaves the least room.

    Bit c of ``open_`` says that some sequence has exactly c tokens of room.
    """
    packing = list(map(list, packing))
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0
    for i, sequence in enumerate(packing):
        c = capacity - sum(lengths[p] for p in sequence)
        room[c].append(i)
        open_ |= 1 << c
    for p in pieces:
        fitting = open_ >> lengths[p]
        if fitting:
            c = lengths[p] + (fitting & -fitting).bit_length() - 1
            i = room[c].pop()
            if not room[c]:
                open_ ^= 1 << c
            packing[i].append(p)
        else:
            c, i = capacity, len(packing)
            packing.append([p])
        room[c - lengths[p]].append(i)
        open_ |= 1 << (c - lengths[p])
    return packing


def crossover(into: Packing, other: Packing, lengths: list[int], capacity: int, rnd: random.Random) -> Packing:
    """``into`` with about half of the other packing's well-filled sequences put in whole."""
    full = [s for s in other if sum(lengths[p] for p in s) >= 0.999 * capacity and rnd.random() < 0.5]
    taken = {p for s in full for p in s}
    kept = [s for s in into if taken.isdisjoint(s)]
    placed = taken.union(*kept)
    freed = sorted((p for s in into for p in s if p not in placed), key=lengths.__getitem__, reverse=True)
    return best_fit(full + kept, freed, lengths, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[Packing] = (), population: int = 4, generations: int = 12) -> Packing:
    """The best packing an island finds: fewest sequences, then fullest ones."""
    rnd = random.Random(seed)
    least = -(-sum(lengths) // capacity)

    def cost(packing: Packing) -> tuple[int, int]:
        return len(packing), -sum(sum(lengths[p] for p in s) ** 2 for s in packing)

    found = sorted(elites, key=cost)
    while len(found) < population and not (found and len(found[0]) == least):
        blur = 0.02 * len(found) * capacity  # the first packing takes pieces strictly by length
        order = sorted(range(len(lengths)), key=lambda p: -lengths[p] + rnd.random() * blur)
        found.append(best_fit([], order, lengths, capacity))
        found.sort(key=cost)
    for _ in range(generations):
        if len(found[0]) == least:
            break
        a, b = rnd.sample(found, 2)
        found = sorted([*found, crossover(a, b, lengths, capacity, rnd)], key=cost)[:population]
    return found[0]


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_size: int = 4096, islands: int = 2) -> DataFrame:
    """``pieces`` with the sequence each one is in (``sequence_id``) and its place there (``offset``).

    ``pieces`` needs a ``length`` of 1 to ``capacity``; its other columns are
    kept, but for earlier ones with the two new names. Two groups never share a sequence, so a group wastes less than one
    sequence more than packing everything together would.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = written(pieces.select("length", set_aside(pieces, "length"), F.monotonically_increasing_id().alias("_row")), "pieces")
    groups = max(1, -(-pieces.count() // group_size))
    slim = pieces.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))

    def island(key: tuple, table: pa.Table) -> pa.Table:
        """One island's run. With ``origin`` and ``sequence`` columns, its rows hold the packings to start from."""
        group, at = (k.as_py() for k in key)
        table = table.sort_by("_row")
        row, length = table["_row"].to_numpy(), table["length"].to_numpy()
        elites = []
        if "origin" in table.column_names:
            origin, sequence = table["origin"].to_numpy(), table["sequence"].to_numpy()
            for o in np.unique(origin):
                packing: Packing = [[] for _ in range(sequence[origin == o].max() + 1)]
                for p, s in enumerate(sequence[origin == o].tolist()):
                    packing[s].append(p)
                elites.append(packing)
            row, length = row[origin == origin[0]], length[origin == origin[0]]
        found = evolve(length.tolist(), capacity, seed=group * islands + at, elites=elites)
        order = np.array([p for s in found for p in s])
        sequence = np.repeat(np.arange(len(found)), [len(s) for s in found])
        ends = np.cumsum(length[order])
        first = np.searchsorted(sequence, sequence)
        offset = ends - length[order] - (ends - length[order])[first]
        n = len(order)
        columns = [np.full(n, group), np.full(n, at, np.int32), row[order], length[order], sequence.astype(np.int32), offset, np.full(n, len(found), np.int32)]
        return pa.table(columns, ["_group", "island", "_row", "length", "sequence", "offset", "sequences"])

    schema = "_group long, island int, _row long, length long, sequence int, offset long, sequences int"
    numbers = F.array(*[F.lit(i) for i in range(islands)])
    first = slim.withColumn("island", F.explode(numbers)).groupBy("_group", "island").applyInArrow(island, schema)
    elites = written(first, "packings")
    moved = elites.select(
        "_group", "_row", "length", "sequence", F.col("island").alias("origin"),
        F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(islands)))).alias("island"),
    )
    second = written(moved.groupBy("_group", "island").applyInArrow(island, schema), "packings")
    best = second.groupBy("_group").agg(F.min(F.struct("sequences", "island")).alias("best"))
    chosen = second.join(best, "_group").where("island = best.island").select(
        "_row", (F.col("_group") * (1 << 20) + F.col("sequence")).alias("sequence_id"), "offset"
    )
    kept = [F.col("length") if c == "length" else F.col("others").getField(c).alias(c) for c in columns]
    return pieces.join(chosen, "_row").select(*kept, "sequence_id", "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from packed pieces that carry their ``ids``: the token ids of each training sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes, in as few sequences of ``capacity`` tokens as are found.

    With ``with_ids``, each piece carries its token ids, from which
    :func:`packed_sequences` makes the training sequences.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    return pack_pieces(document_pieces(docs, tokenizer, capacity, with_ids=with_ids), capacity)


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pack_documents(read_table(spark, source_dir, "documents"))
