"""Range asymmetric numeral system (rANS) for blocks of token ids.

One static frequency table serves all blocks. A block's ids are dealt over
interleaved lanes, id i to lane i mod lanes, and every lane has its own coder
state, so one array operation codes a whole row of ids. At fixed rows the
coder notes all states, the place in the stream and a checksum of the ids up
to the next such checkpoint. Decoding can start at any checkpoint.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PRECISION = 20  # frequencies sum to 2 ** PRECISION
LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW << 32)
HEADER = struct.Struct("<IIII")  # ids, lanes, checkpoints, words


class FrequencyTable:
    """Frequencies scaled to 2 ** PRECISION; every id that occurs keeps at least 1."""

    def __init__(self, counts: np.ndarray):
        total = 1 << PRECISION
        counts = np.asarray(counts, np.float64)
        freq = np.where(counts > 0, np.maximum(1, np.floor(counts * (total / max(counts.sum(), 1)))), 0).astype(np.int64)
        order = np.argsort(-freq, kind="stable")
        spare = total - int(freq.sum())
        if spare > 0:
            freq[order[0]] += spare
        for i in order:
            if spare >= 0:
                break
            taken = min(-spare, int(freq[i]) // 2)
            freq[i] -= taken
            spare += taken
        self.freq = freq.astype(np.uint64)
        self.first = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)


def encode(ids: np.ndarray, table: FrequencyTable, lanes: int = 1024, checkpoint_rows: int = 256) -> bytes:
    """The block's header, checkpoints and stream of 32-bit words."""
    lanes = max(1, min(lanes, len(ids)))
    rows = -(-len(ids) // lanes)
    state = np.full(lanes, LOW, np.uint64)
    words, written, checkpoints = [], 0, []
    for row in range(rows - 1, -1, -1):
        symbols = ids[row * lanes : (row + 1) * lanes]
        x, f = state[: len(symbols)], table.freq[symbols]
        full = x >= f << np.uint64(63 - PRECISION)
        out = x[full].astype("<u4")
        words.append(out)
        written += len(out)
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[: len(symbols)] = (whole << np.uint64(PRECISION)) + (x - whole * f) + table.first[symbols]
        if row % checkpoint_rows == 0:
            span = ids[row * lanes : (row + checkpoint_rows) * lanes].astype("<u4")
            checkpoints.append(struct.pack("<III", row, written, zlib.crc32(span)) + state.astype("<u8").tobytes())
    stream = b"".join(w.tobytes() for w in reversed(words))
    return HEADER.pack(len(ids), lanes, len(checkpoints), written) + b"".join(reversed(checkpoints)) + stream


def decode(block: bytes, table: FrequencyTable, first_checkpoint: int = 0, last_checkpoint: int | None = None) -> np.ndarray:
    """The ids from one checkpoint to another, by default all of them. A checksum that differs is an error."""
    n, lanes, count, total = HEADER.unpack_from(block)
    size = 12 + 8 * lanes
    words = np.frombuffer(block, "<u4", total, HEADER.size + count * size)
    marks = [struct.unpack_from("<III", block, HEADER.size + k * size) for k in range(count)]
    parts = [np.empty(0, np.uint32)]
    for k in range(count)[first_checkpoint:last_checkpoint]:
        row, left, crc = marks[k]
        state = np.frombuffer(block, "<u8", lanes, HEADER.size + k * size + 12).copy()
        end = min(n, marks[k + 1][0] * lanes if k + 1 < count else n)
        ids, at = np.empty(end - row * lanes, np.uint32), total - left
        for start in range(0, len(ids), lanes):
            x = state[: len(ids) - start]
            slot = x & np.uint64((1 << PRECISION) - 1)
            symbols = table.symbol[slot]
            ids[start : start + lanes] = symbols
            x[:] = table.freq[symbols] * (x >> np.uint64(PRECISION)) + slot - table.first[symbols]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << np.uint64(32) | words[at : at + len(low)]
            at += len(low)
        if zlib.crc32(ids.astype("<u4")) != crc:
            raise ValueError(f"ids after checkpoint {k} do not match their checksum")
        parts.append(ids)
    return np.concatenate(parts)
