"""Toxicity scores from a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: letters that look like Latin ones and digits that stand
for letters become those letters. The lexicon holds beginnings of words with
their log odds in toxic against clean documents, learned from labelled ones,
and exceptions: longer phrases in which an entry means no harm. The weights
found are set against the text's length, and a logistic curve fitted on the
same labelled documents turns that into a score from 0 to 1.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table, slices
from tallyhouse.session import written

#: Each Latin letter with the capital and small letters of other kinds that look like it, as they are after NFKC.
LOOKALIKES_OF = {
    "a": "аАαΑɑ",
    "b": "вВьЬβΒƅƄ",
    "c": "сСςᴄⲥⲤ",
    "d": "ԁԀ",
    "e": "еЕҽҼєЄεΕ℮",
    "f": "ϝϜքƒ",
    "g": "ɡցƍԍԌ",
    "h": "нНһҺհΗ",
    "i": "іІιΙıɩɪ",
    "j": "јЈϳͿ",
    "k": "кКκΚĸ",
    "l": "ӏӀǀʟ",
    "m": "мМΜᴍ",
    "n": "пηΝոռɴ",
    "o": "оОοΟσօՕᴏ",
    "p": "рРρΡ",
    "q": "ԛԚգզ",
    "r": "гᴦʀⲅ",
    "s": "ѕЅƽƼՏꜱ",
    "t": "тТτΤᴛ",
    "u": "υսՍʋᴜ",
    "v": "ѵѴνᴠ",
    "w": "ѡѠԝԜաωɯᴡ",
    "x": "хХχΧ",
    "y": "уУүҮγΥɣʏყ",
    "z": "ζΖᴢ",
}
LOOKALIKES = {ord(c): latin for latin, others in LOOKALIKES_OF.items() for c in others}
#: Digits and signs written for letters.
LEET = str.maketrans("013457@$", "oieastas")
#: Characters without width, which can hide inside a word.
INVISIBLE = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
SPACES = {c: " " for c in range(128) if not chr(c).isalnum()}
FOLDED = SPACES | INVISIBLE | LOOKALIKES | LEET
LONGEST = 10


def fold(text: str) -> str:
    """Lower case with look-alikes and digits undone, and one space before every word."""
    if not unicodedata.is_normalized("NFKC", text):
        text = unicodedata.normalize("NFKC", text)
    return " " + " ".join(text.translate(FOLDED).lower().split())


@dataclass
class Lexicon:
    """``weights`` and ``exceptions`` are folded phrases that begin with the space before their first word."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = 0.0
    base: float = 0.01  # the score of a text without any entry
    automaton: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}  # built again in each task

    def density(self, text: str | None) -> float:
        """Weights found per word, the longest entry at each place counting."""
        if not text or not self.weights:
            return 0.0
        if self.automaton is None:
            import ahocorasick

            self.automaton = ahocorasick.Automaton()
            for phrase in {*self.weights, *self.exceptions}:
                self.automaton.add_word(phrase, (len(phrase), 0.0 if phrase in self.exceptions else self.weights[phrase]))
            self.automaton.make_automaton()
        folded = fold(text)
        best: dict[int, tuple[int, float]] = {}
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length
            if length > best.get(start, (0, 0.0))[0]:
                best[start] = length, weight
        return sum(weight for _, weight in best.values()) / folded.count(" ")

    def score(self, text: str | None) -> float:
        density = self.density(text)
        return 1 / (1 + math.exp(-max(-30.0, self.slope * math.log(density) + self.offset))) if density > 0 else self.base


def learn_lexicon(labelled: DataFrame, min_docs: int = 3, min_odds: float = 3.0, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from (text, toxic) rows, which should be a bounded sample.

    A beginning of words qualifies when at least ``min_docs`` toxic documents
    have it and its log odds reach ``min_odds``. Of beginnings that continue
    each other, the one that tells the classes apart best is kept. Words that
    begin with an entry but are at home in clean documents become exceptions,
    besides those given. Documents with the same longest word are taken for
    copies and count once; else every word of a toxic text with many copies
    would look toxic.
    """

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in slices(batches, "text"):
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(fold(text).split())
                counts[toxic].update({" " + w[:n] for w in words for n in range(3, min(len(w), LONGEST) + 1)})
        phrases = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), *(pa.array([c[p] for p in phrases], pa.int64()) for c in counts)], ["phrase", "clean", "toxic"])

    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    longest = F.array_max(F.transform(F.split("text", r"\s+"), lambda w: F.struct(F.length(w), w)))
    labelled = written(labelled.withColumn("longest", longest).dropDuplicates(["longest", "toxic"]).drop("longest"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    counted = labelled.mapInArrow(beginnings, "phrase string, clean long, toxic long").groupBy("phrase").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = {r["phrase"]: r for r in counted.where(F.col("toxic") >= min_docs).withColumn("odds", odds).collect()}

    def told_apart(row) -> float:
        """The log likelihood ratio of the phrase's share in each class against its share overall."""
        overall = (row["toxic"] + row["clean"]) / (n_toxic + n_clean)
        return sum(n * math.log(n / size / overall) for n, size in ((row["toxic"], n_toxic), (row["clean"], n_clean)) if n)

    weights: dict[str, float] = {}
    begun: set[str] = set()  # all beginnings of the entries
    for phrase in sorted((p for p, r in found.items() if r["odds"] >= min_odds), key=lambda p: (-told_apart(found[p]), -len(p), p)):
        if phrase not in begun and not any(phrase[:n] in weights for n in range(4, len(phrase))):
            weights[phrase] = found[phrase]["odds"]
            begun.update(phrase[:n] for n in range(4, len(phrase) + 1))
    at_home = tuple(p for p, r in found.items() if r["odds"] < 0 and any(p[:n] in weights for n in range(4, len(p))))
    lexicon = Lexicon(weights, exceptions + at_home)

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([lexicon.density(t) for t in batch["text"].to_pylist()], pa.float64())], ["toxic", "density"])

    measured = labelled.mapInArrow(densities, "toxic int, density double").toPandas()
    hit = measured[measured["density"] > 0]
    lexicon.base = (float(measured["toxic"][measured["density"] <= 0].sum()) + 0.5) / (len(measured) - len(hit) + 2)
    if len(hit):
        lexicon.slope, lexicon.offset = _logistic(np.log(hit["density"].to_numpy()), hit["toxic"].to_numpy(float))
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and offset by Newton's method; the slope is held back, so that few false hits don't tip it."""
    a = np.stack([x, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (p - y) + [ridge * w[0], 0.01 * w[1]]
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag([ridge, 0.01]), gradient)
    return float(max(w[0], 0.0)), float(w[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = 8000) -> DataFrame:
    """(text, toxic) of up to ``limit`` labelled documents for which ``usable`` holds, chosen by a hash of doc_id."""
    chosen = labels.where("toxic is not null").select(F.col("doc_id").cast("long"), "toxic").where(usable).orderBy(F.xxhash64("doc_id")).limit(limit)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(texts.join(F.broadcast(written(chosen, "labels")), "doc_id").select("text", "toxic"), "labelled")  # at most ``limit`` rows


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row; a null or empty text gets the score of a text without entries."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([lexicon.score(t) for t in batch["text"].to_pylist()], pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remainder(n: int) -> Column:
    """The CRC-32 of doc_id as text, modulo ``n``: which part of a split a document is in."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores for all documents; those with remainder 2 of 4 are held out from learning."""
    docs = read_table(spark, source_dir, "documents")
    lexicon = learn_lexicon(labelled_sample(docs, read_table(spark, source_dir, "labels"), remainder(4) != 2))
    return score_toxicity(docs, lexicon).select("doc_id", (remainder(4) == 2).alias("held_out"), "score", "predicted")
