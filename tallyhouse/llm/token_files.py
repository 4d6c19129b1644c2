"""Token ids of a corpus in compressed binary files, in document order.

Texts are sorted by doc_id over the cluster, encoded, and gathered into blocks
of whole documents. When every block is known, one frequency table over all
ids is made and each block is coded with it (``rans``). A block's frame holds
its place in the corpus, its documents' ids and lengths and the coded ids, so
blocks can be read in any order and in parallel.

``path/table`` holds the frequency table and ``path/blocks`` the blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.binary_files import FRAME_END, read_files, write_frames
from tallyhouse.llm.rans import FrequencyTable, decode, encode
from tallyhouse.llm.tables import read_table, slices, tokenizer_file
from tallyhouse.llm.tokens import TEXT_BYTES, lasting_encoder
from tallyhouse.session import ensure_checkpoint_dir, new_run_dir

#: Magic, documents, first id's place in the corpus, bytes of coded ids.
FRAME = "<4sIQQ"
MAGIC = b"TIDS"
BLOCKS_PER_FILE = 64


def id_blocks(docs: DataFrame, tokenizer: str, end_id: int, block_ids: int) -> DataFrame:
    """(part, first, n, doc_ids, lengths, ids): sorted documents' ids in blocks; ``first`` counts within the part."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lasting_encoder(tokenizer)
        first, docs_, lengths_, ids_ = 0, [], [], []

        def block() -> pa.RecordBatch:
            ids, lengths = np.concatenate(ids_), np.concatenate(lengths_)
            packed = zstandard.ZstdCompressor(level=1).compress(ids.astype("<u2" if ids.max() < 1 << 16 else "<u4"))
            wide = int(ids.max() >= 1 << 16)
            row = [first, len(ids), wide, np.concatenate(docs_).astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), packed]
            return pa.RecordBatch.from_pylist([dict(zip(["first", "n", "wide", "doc_ids", "lengths", "ids"], row))], schema)

        for batch in slices(batches, "text", TEXT_BYTES):
            ids, lengths = encoder.encode(batch["text"])
            ids_.append(np.insert(ids, np.cumsum(lengths), np.uint32(end_id)))
            lengths_.append(lengths + 1)
            docs_.append(batch["doc_id"].to_numpy())
            if sum(map(len, ids_)) >= block_ids:
                yield block()
                first += sum(map(len, ids_))
                docs_, lengths_, ids_ = [], [], []
        if ids_:
            yield block()

    schema = pa.schema([("first", pa.int64()), ("n", pa.int64()), ("wide", pa.int32()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("ids", pa.binary())])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    found = ordered.mapInArrow(blocks, "first long, n long, wide int, doc_ids binary, lengths binary, ids binary")
    return found.withColumn("part", F.spark_partition_id())


def _unpacked(row: dict) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(row["ids"]), "<u4" if row["wide"] else "<u2")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, block_ids: int = 1 << 19) -> None:
    """Write every document's ids, and ``end_id`` after each, in ascending doc_id order.

    A null text counts as empty. Rows without a doc_id have no place in the
    order and are left out; rows that repeat one stay, side by side.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = id_blocks(docs, tokenizer, end_id, block_ids).checkpoint()  # keeps the partitions and their order

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for row in (r for b in batches for r in b.to_pylist()):
            found = np.bincount(_unpacked(row))
            size = max(len(total), len(found))
            total = np.pad(total, (0, size - len(total))) + np.pad(found, (0, size - len(found)))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    # at most one row per id of the vocabulary reaches the driver, and one number per partition
    counts = blocks.select("ids", "wide").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    frequencies[counts["id"]] = counts["n"]
    sizes = sorted((r["part"], r["n"]) for r in blocks.groupBy("part").agg(F.sum("n").alias("n")).collect())
    starts = dict(zip([p for p, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist()))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for row in (r for b in batches for r in b.to_pylist()):
            table = table or FrequencyTable(frequencies)
            coded = encode(_unpacked(row), table)
            head = struct.pack(FRAME, MAGIC, len(row["doc_ids"]) // 8, starts[row["part"]] + row["first"], len(coded))
            yield pa.RecordBatch.from_arrays([pa.array([head + row["doc_ids"] + row["lengths"] + coded], pa.binary())], ["frame"])

    table = zlib.compress(frequencies.astype("<u8").tobytes())
    spark = docs.sparkSession
    write_frames(spark.createDataFrame([(bytearray(table),)], "frame binary"), f"{path}/table")
    write_frames(blocks.mapInArrow(frames, "frame binary"), f"{path}/blocks", BLOCKS_PER_FILE)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of every document in the files under ``path``."""
    stored = read_files(spark, f"{path}/table").select("content").first()["content"]
    frequencies = np.frombuffer(zlib.decompress(stored[: -len(FRAME_END)]), "<u8")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for content in (c.as_buffer() for b in batches for c in b["content"]):
            table = table or FrequencyTable(frequencies)
            view, at = memoryview(content), 0
            while at < len(view):
                magic, n, first, size = struct.unpack_from(FRAME, view, at)
                body = at + struct.calcsize(FRAME)
                at = body + 12 * n + size + len(FRAME_END)
                if magic != MAGIC or view[at - len(FRAME_END) : at] != FRAME_END:
                    raise ValueError("not a block of token ids, or a damaged one")
                doc_ids, lengths = np.frombuffer(view, "<i8", n, body), np.frombuffer(view, "<u4", n, body + 8 * n).astype(np.int64)
                ids = decode(view[body + 12 * n : body + 12 * n + size], table).astype("<u4")
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                columns = [pa.array(doc_ids), pa.array(first + ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return read_files(spark, f"{path}/blocks").select("content").mapInArrow(documents, schema)


def token_files_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Encode all documents into files under ``path``, by default in a new shared folder, and read them back."""
    path = path or new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path)
