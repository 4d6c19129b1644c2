"""Word n-gram sets of whole texts as 64-bit numbers, made with array operations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplication loses nothing
SHIFT = np.uint64(31)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> SHIFT)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words has one shingle, all its words; a text without
    words, or a null one, has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    known = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    which = coded.indices.to_numpy()
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    if "" in known:  # white space at either end leaves empty words
        there = known[which] != ""
        bounds = np.concatenate([[0], np.cumsum(there)])[bounds]
        which = which[there]
    numbers = pd.util.hash_array(known, categorize=False)[which] if len(known) else np.empty(0, np.uint64)
    joined = numbers.copy()
    for k in range(1, size):
        joined[:-k or None] = joined[:-k or None] * FACTOR + numbers[k:]
    joined = _mixed(joined)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(joined[a : b - size + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = short * FACTOR + numbers[k : k + 1]
            sets.append(_mixed(short))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
