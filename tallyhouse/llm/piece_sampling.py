"""Sampled segmentations of texts into SentencePiece ids.

All ways to cut a word into pieces form a lattice. Forward filtering adds up
the probability of every way to reach each place in the word; backward
sampling then draws pieces from the end to the start, so that each
segmentation comes up with its own probability. Draws depend on a seed and the
row's key alone: the same row gets the same pieces in any job, and another
seed gives another segmentation.

Words are looked up in a store of lattices, and all words of a batch are
sampled together with array operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table, slices, tokenizer_file

BYTE_COST = 12.0  # the price, as a negative log probability, of each byte of a character that has no piece
DRAWS = 2.0**24  # different draws; shares are multiples of their inverse, so sums with places are exact
NO_CUT = 1 << 21  # above every code point


class PieceSampler:
    """Lattices of the words met so far.

    A model orders its pieces by frequency, so their ranks give Zipf probabilities.

    ``smoothing`` is the power these are raised to: at 1 nearly every word
    stays in as few pieces as it can, at 0 all ways to cut it are alike.
    """

    def __init__(self, path: str, smoothing: float = 0.2, max_words: int = 150_000, max_arcs: int = 6_000_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes_of = []
        self.byte_id = np.zeros(256, np.int32)
        trie, piece_at = {}, [-1]
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
                continue
            self.bytes_of.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode())
            node = 0
            for c in self.bytes_of[-1].decode():
                key = node * NO_CUT + ord(c)
                if key not in trie:
                    trie[key] = len(piece_at)
                    piece_at.append(-1)
                node = trie[key]
            if node:
                piece_at[node] = i
        self.keys = np.array(sorted(trie), np.int64)
        self.next = np.array([trie[k] for k in self.keys.tolist()], np.int64)
        self.piece_at = np.array(piece_at, np.int32)
        self.cost = smoothing * np.log(np.arange(size) + 10.0)
        self.table = pa.array(self.bytes_of, pa.binary())
        self.max_words, self.max_arcs = max_words, max_arcs
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.first = np.empty(0, np.int64)  # a word's first character, counted over all words
        self.last = np.empty(0, np.int64)
        # arcs by the character they end at: that character plus the share of the draws up to and with this arc
        self.edge = np.empty(0, np.float64)
        self.start = np.empty(0, np.int64)
        self.piece = np.empty(0, np.int32)  # an id, or for characters of several bytes without a piece, minus the code point

    def _learn(self, words: list[str]) -> None:
        """Forward filtering over the lattices of new words."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(lengths) - lengths
        begin, end = np.repeat(first, lengths), np.repeat(first + lengths, lengths)
        place = np.arange(len(chars))
        starts, ends, pieces = [], [], []
        at, node = place, np.zeros(len(chars), np.int64)
        depth = 0
        while len(at):
            key = node * NO_CUT + chars[at + depth]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[found] == key
            at, node = at[there], self.next[found[there]]
            whole = self.piece_at[node] >= 0
            starts.append(at[whole])
            ends.append(at[whole] + depth)
            pieces.append(self.piece_at[node[whole]])
            if depth == 0:
                alone = np.ones(len(chars), bool)
                alone[at[whole]] = False
                missing = np.flatnonzero(alone)
                starts.append(missing)
                ends.append(missing)
                code = chars[missing]
                pieces.append(np.where(code < 128, self.byte_id[np.minimum(code, 127)], -code).astype(np.int32))
            depth += 1
            more = at + depth < end[at]
            at, node = at[more], node[more]
        start, stop, piece = map(np.concatenate, (starts, ends, pieces))
        step = stop - begin[stop]
        order = np.argsort(step * len(chars) + stop, kind="stable")
        start, stop, piece, step = start[order], stop[order], piece[order], step[order]
        size = np.where(piece < 0, np.where(-piece < 0x800, 2, np.where(-piece < 0x10000, 3, 4)), 1)
        cost = np.where(piece < 0, size * BYTE_COST, self.cost[np.maximum(piece, 0)])
        reached = np.zeros(len(chars))
        share = np.empty(len(start))
        bounds = np.searchsorted(step, np.arange(step[-1] + 2))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if a == b:
                continue
            inner = start[a:b] > begin[start[a:b]]
            way = np.where(inner, reached[start[a:b] - 1], 0.0) - cost[a:b]
            heads = np.flatnonzero(np.diff(stop[a:b], prepend=-1))
            total = np.logaddexp.reduceat(way, heads)
            reached[stop[a:b][heads]] = total
            n = np.diff(np.append(heads, b - a))
            running = np.exp(way - np.repeat(total, n))
            for k in range(1, n.max()):  # sums within a place only, so that they don't depend on the other words
                arcs = heads[n > k] + k
                running[arcs] += running[arcs - 1]
            running = np.floor(running * DRAWS) / DRAWS
            running[heads + n - 1] = 1.0
            share[a:b] = running
        order = np.argsort(stop, kind="stable")
        base = int(self.last[-1]) + 1 if len(self.last) else 0
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.first = np.concatenate([self.first, base + first])
        self.last = np.concatenate([self.last, base + first + lengths - 1])
        self.edge = np.concatenate([self.edge, base + stop[order] + share[order]])
        self.start = np.concatenate([self.start, base + start[order]])
        self.piece = np.concatenate([self.piece, piece[order]])

    def sample(self, texts: pa.Array, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, and where each text's begin and end."""
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))  # as the library does
        words, bounds = _words(texts)
        if not len(words):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.number) > self.max_words or len(self.piece) > self.max_arcs:
            self._forget()
        if new := [w for w in distinct if w not in self.number]:
            self._learn(new)
        number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        draw = _mixed(keys.astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))[row]
        draw = _mixed(draw + (np.arange(len(row)) - bounds[row]).astype(np.uint64))
        at, first, word = self.last[number], self.first[number], np.arange(len(number))
        taken, steps = [], np.zeros(len(number), np.int64)
        while len(word):
            draw = _mixed(draw + np.uint64(1))
            arc = np.searchsorted(self.edge, at + (draw >> np.uint64(40)) / DRAWS, side="right")
            taken.append((word, self.piece[arc]))
            steps[word] += 1
            at = self.start[arc] - 1
            more = at >= first
            at, first, word, draw = at[more], first[more], word[more], draw[more]
        ends = np.cumsum(steps)
        ids = np.empty(ends[-1], np.int32)
        for k, (word, piece) in enumerate(taken):
            ids[ends[word] - 1 - k] = piece
        ends = np.append(0, ends)[bounds]
        return self._spelled(ids, ends) if (ids < 0).any() else (ids, ends)

    def _spelled(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece written out as the ids of their bytes."""
        odd = np.flatnonzero(ids < 0)
        spelled = [self.byte_id[list(chr(-i).encode("utf-8"))] for i in ids[odd].tolist()]
        size = np.ones(len(ids), np.int64)
        size[odd] = [len(s) for s in spelled]
        places = np.append(0, np.cumsum(size))
        out = np.repeat(ids, size)
        out[np.repeat(ids < 0, size)] = np.concatenate(spelled)
        return out, places[ends]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts that the ids spell, without the space before their first word."""
        spelled = self.table.take(pa.array(ids))
        places = np.frombuffer(spelled.buffers()[1], np.int32, len(ids) + 1)[ends]
        texts = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(places.astype(np.int32)), spelled.buffers()[2]])
        return pc.replace_substring_regex(texts, r"\A ", "")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before each run of spaces, and where each text's words begin and end."""
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset :]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    cut = np.zeros(len(data) + 1, bool)
    space = data == 32
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    cuts = cuts[cuts >= offsets[0]]
    words = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), texts.buffers()[2]])
    return words, np.searchsorted(cuts, offsets)


@lru_cache(maxsize=1)
def piece_sampler(path: str) -> PieceSampler:
    """The sampler of this Python worker, kept from task to task."""
    return PieceSampler(path)


def sample_pieces(docs: DataFrame, model: str, seed: int = 0) -> DataFrame:
    """(doc_id, ids, n_pieces, lossless) for every row, drawn anew for every ``seed``.

    ``lossless`` says that the ids decode to the text. A null text counts as
    an empty one, which has no ids. A null doc_id is kept and drawn as 0.
    """

    def sample(batches):
        sampler = piece_sampler(model)
        for batch in slices(batches, "text", 3 << 19):
            ids, ends = sampler.sample(batch["text"], pc.fill_null(batch["doc_id"], 0).to_numpy(), seed)
            same = pc.equal(sampler.decode(ids, ends), pc.fill_null(batch["text"], ""))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(np.diff(ends)), same], ["doc_id", "ids", "n_pieces", "lossless"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(sample, "doc_id long, ids array<int>, n_pieces long, lossless boolean")


def sample_pieces_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_pieces(read_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
