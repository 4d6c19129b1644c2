"""Language identification by words, with shorter and shorter pieces for unknown ones.

A word seen in learning adds its log frequency in each language. An unseen one
is judged by its character n-grams: the longest length of which any n-gram is
known decides, so 4-grams come first and single letters last.

Every text with a letter gets the likeliest of the learned languages. Whether
that can be relied on is told apart from it: the text counts as unfamiliar when
most of its letters are in words of which no n-gram is known, or when no
language is clearly likelier than by chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table, slices
from tallyhouse.llm.toxicity import remainder
from tallyhouse.session import written

LENGTHS = (4, 3, 2, 1)
UNKNOWN = "und"
#: How far from an equal share (0) to certainty (1) the likeliest language must be.
ABOVE_CHANCE = 0.1


def words_of(texts: pa.Array) -> pa.Array:
    """Each text's words: runs of letters and their marks, in lower case."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " ")
    return pc.ascii_split_whitespace(letters)


def pieces_of(word: str, length: int) -> Iterator[str]:
    """N-grams of the word with its ends marked; the letters alone for length 1."""
    marked = f"<{word}>" if length > 1 else word
    return (marked[i : i + length] for i in range(len(marked) - length + 1))


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, np.ndarray]  # log frequency in each language
    pieces: dict[str, np.ndarray]  # the same for n-grams, against those of their length

    def word(self, word: str) -> tuple[np.ndarray, bool]:
        """The word's score in each language, and whether more of it is known than single letters."""
        if word in self.words:
            return self.words[word], True
        for length in LENGTHS:
            found = [self.pieces[p] for p in pieces_of(word, length) if p in self.pieces]
            if found:
                return sum(found) / len(found), length > 1
        return np.zeros(len(self.languages)), False

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's likeliest language, its share of the likelihood, and whether the text is familiar.

        A text without letters is ``und``, with a share of 0.
        """
        words = words_of(texts)
        coded = words.flatten().dictionary_encode()
        scores = np.empty((len(coded.dictionary), len(self.languages) + 2))
        for row, word in zip(scores, coded.dictionary.to_pylist()):
            row[:-2], known = self.word(word)
            row[-2:] = len(word) * known, len(word)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        which = coded.indices.to_numpy()
        sums = np.array([scores[which[a:b]].sum(axis=0) for a, b in zip(bounds[:-1], bounds[1:])])
        sums, known, letters = sums[:, :-2], sums[:, -2], sums[:, -1]
        best = sums.argmax(axis=1)
        share = 1 / np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -700)).sum(axis=1)
        chance = 1 / len(self.languages)
        familiar = (letters > 0) & (2 * known >= letters) & (share >= chance + ABOVE_CHANCE * (1 - chance))
        return [self.languages[i] if n else UNKNOWN for i, n in zip(best, letters)], np.where(letters > 0, share, 0.0), familiar


def learn_languages(labelled: DataFrame, min_count: int = 3) -> LanguageModel:
    """A model from (text, lang) rows, which should be a bounded sample.

    Words and n-grams that occur fewer than ``min_count`` times are left to
    the shorter n-grams.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in slices(batches, "text"):
            lang = batch["lang"].to_pylist()
            words = words_of(batch["text"])
            for row, found in zip(lang, words.to_pylist()):
                counts.setdefault(row, Counter()).update(found)
        for lang, words in counts.items():
            words.pop("", None)
            pieces: Counter = Counter()
            for word, n in words.items():
                for length in LENGTHS:
                    for piece in pieces_of(word, length):
                        pieces[length, piece] += n
            rows = [(0, w, n) for w, n in words.items()] + [(length, p, n) for (length, p), n in pieces.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(rows), pa.string()), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.string(), pa.int64())))],
                ["lang", "length", "piece", "n"],
            )

    # in small tasks, as the counts take much more memory than the texts
    counted = labelled.select("text", "lang").repartition(32).mapInArrow(count, "lang string, length int, piece string, n long").groupBy("lang", "length", "piece").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= min_count).toPandas()
    languages = sorted(rows["lang"].unique())
    tables: list[dict[str, np.ndarray]] = []
    for part in (rows[rows["length"] == 0], *(rows[rows["length"] == n] for n in LENGTHS)):
        wide = part.pivot(index="piece", columns="lang", values="n").reindex(columns=languages).fillna(0.0) + 0.5
        logs = np.log((wide / wide.sum()).to_numpy())
        tables.append(dict(zip(wide.index, logs)))
    return LanguageModel(languages or [UNKNOWN], tables[0], {p: s for table in tables[1:] for p, s in table.items()})


def language_sample(docs: DataFrame, usable: Column, limit: int = 8000) -> DataFrame:
    """(text, lang) of up to ``limit`` documents for which ``usable`` holds, chosen by a hash of doc_id."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    chosen = known.select(F.col("doc_id").cast("long")).where(usable).orderBy(F.xxhash64("doc_id")).limit(limit)
    texts = known.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "lang")
    return written(texts.join(F.broadcast(written(chosen.distinct(), "chosen")), "doc_id").select("text", "lang"), "labelled")  # at most ``limit`` ids


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, familiar) for every row; null texts and those without a letter are ``und`` with score 0."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lang, score, familiar = model.predict(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(familiar)], ["doc_id", "lang_pred", "score", "familiar"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double, familiar boolean")


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all documents; those with remainder 0 of 5 are held out from learning."""
    docs = read_table(spark, source_dir, "documents")
    model = learn_languages(language_sample(docs, remainder(5) != 0))
    return identify_languages(docs, model).select("doc_id", (remainder(5) == 0).alias("held_out"), "lang_pred", "score", "familiar")
