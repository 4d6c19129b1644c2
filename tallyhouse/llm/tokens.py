"""Token ids of whole texts, with a memory of words already encoded.

Texts repeat their words, and a tokenizer that drops white space encodes each
word on its own. Such a tokenizer is asked once per distinct word; the texts
are then put together from the remembered ids with array operations. The
result is the one that encoding each whole text gives.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: A full stop or comma that ends a word. Tokenizers split there anyway, so a space changes nothing.
WORD_END = r"([a-z0-9ß-öø-ɏ])([.,])(\s|$)"
#: Combining marks join across such places (İ in lower case ends with one), and special tokens are found before
#: lower-casing: such texts go whole.
WHOLE = r"\pM|İ|<\|"
#: Text to encode at once; what is made of it takes some 50 times as much memory.
TEXT_BYTES = 2 << 20
#: Words to encode in one text.
TOGETHER = 20


class TextEncoder:
    """Encodes Arrow arrays of texts. Beyond ``max_words`` remembered words, the longest unused half is forgotten.

    Words are looked up by a hash of theirs and then compared, all in arrays,
    which take less memory and time than a dictionary.
    """

    def __init__(self, path: str, max_words: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        parts = [i for word in ("ab", ",", "c", "d", ".") for i in self._plain([word])[0]]
        self.by_words = parts == self._plain(["Ab,  C\nd."])[0]
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.words = pa.array([], pa.string())
        self.hashes = np.empty(0, np.uint64)  # in ascending order, and the word that each one is of
        self.hashed = np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.used = np.empty(0, np.int32)  # the last call that needed the word
        self.calls = 0

    @property
    def number(self) -> dict[str, int]:
        """The remembered words and their places."""
        return {word: i for i, word in enumerate(self.words.to_pylist())}

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.used, kind="stable")[: self.max_words // 2])
        lengths = np.diff(self.ends)
        remains = np.zeros(len(lengths), bool)
        remains[kept] = True
        there = remains[self.hashed]
        self.hashes, self.hashed = self.hashes[there], (np.cumsum(remains, dtype=np.int32) - 1)[self.hashed[there]]
        self.words = self.words.take(pa.array(kept))
        self.ids = self.ids[np.repeat(remains, lengths)]
        self.ends = np.concatenate([[0], np.cumsum(lengths[kept])])
        self.used = self.used[kept]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, and how many each text has. A null text has none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, WHOLE).to_numpy(zero_copy_only=False) | (not self.by_words)
        if not whole.any():
            return self._by_words(texts)
        ids, lengths = self._by_words(pc.if_else(pa.array(whole), "", texts))
        rows = np.flatnonzero(whole)
        at = (np.cumsum(lengths) - lengths)[rows]
        found = self._plain(texts.take(pa.array(rows)).to_pylist())
        lengths[rows] = [len(x) for x in found]
        return np.insert(ids, np.repeat(at, lengths[rows]), np.concatenate([np.array(x, np.uint32) for x in found])), lengths

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_END, r"\1 \2\3")
        words = pc.ascii_split_whitespace(spaced)
        coded = words.flatten().dictionary_encode()
        numbers = self._numbers(coded.dictionary)
        starts, lengths = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        which = coded.indices.to_numpy()
        n = lengths[which]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], n)]
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return ids, np.diff(ends[bounds])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The places of distinct ``words`` in the memory, which learns those that it lacks."""
        if len(self.words) > self.max_words:
            self._forget()
        hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        numbers = np.full(len(words), -1, np.int64)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            like = np.flatnonzero(self.hashes[place] == hashes)
            there = self.hashed[place[like]]
            same = pc.equal(self.words.take(pa.array(there)), words.take(pa.array(like))).to_numpy(zero_copy_only=False)
            numbers[like[same]] = there[same]
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = np.arange(len(self.words), len(self.words) + len(new))
            self._learn(words.take(pa.array(new)), hashes[new])
        self.calls += 1
        self.used[numbers] = self.calls
        return numbers

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> None:
        ids, lengths = self._word_ids(words)
        order = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[order])
        self.hashed = np.insert(self.hashed, place, len(self.words) + order)
        self.hashes = np.insert(self.hashes, place, hashes[order])
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.used = np.concatenate([self.used, np.zeros(len(words), np.int32)])

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids one after the other, and how many each has.

        Words of letters alone are encoded ``TOGETHER`` in a text, which takes
        less time, where the tokenizer marks the last id of each.
        """
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False) & self.ends_word.any()
        plain = words.filter(pa.array(letters)).to_pylist()
        joined = self._plain([" ".join(plain[i : i + TOGETHER]) for i in range(0, len(plain), TOGETHER)])
        ids = np.fromiter(chain.from_iterable(joined), np.uint32)
        last = np.flatnonzero(self.ends_word[ids])
        if len(last) != len(plain):  # a letter that the tokenizer takes for something else
            letters[:] = False
            ids, last = ids[:0], last[:0]
        others = self._plain(words.filter(pa.array(~letters)).to_pylist())
        lengths = np.empty(len(words), np.int64)
        lengths[letters] = np.diff(last, prepend=-1)
        lengths[~letters] = np.fromiter(map(len, others), np.int64, len(others))
        found = np.empty(lengths.sum(), np.uint32)
        of_letters = np.repeat(letters, lengths)
        found[of_letters] = ids
        found[~of_letters] = np.fromiter(chain.from_iterable(others), np.uint32)
        return found, lengths


@lru_cache(maxsize=1)
def lasting_encoder(path: str, max_words: int = 800_000) -> TextEncoder:
    """An encoder that a Python worker keeps for its later tasks, so that they need not encode the same words again.

    Its memory of words stays in each worker meanwhile.
    """
    return TextEncoder(path, max_words)
