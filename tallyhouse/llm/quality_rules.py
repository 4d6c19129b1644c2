"""Quality of texts: counted base rules, then likeness to trusted documents.

Texts are cut into overlapping runs of four bytes, and each run is hashed to
one of 65,536 buckets. Two multinomials over the buckets are compared: one of
trusted documents, one of the whole corpus. A text's score is the mean log
ratio of its runs, so its length doesn't matter. Log ratios are kept as whole
numbers; sums of them don't depend on the order or the batches of the rows, and
so a text always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import likely_among, read_table, slices

RUN = 4
BUCKET_BITS = 16
#: What a log ratio of 1 is as a whole number.
UNIT = 1 << 20
#: Steps of a score of 1 in which labelled documents are counted to find the threshold.
STEPS = 1 << 14
WINDOW = 8
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes one after the other, and where each text starts and the last one ends."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def repeated_words(texts: pa.Array) -> np.ndarray:
    """How many words of each text stand in a run of eight words that the text holds twice or more."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    there = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]  # outer white space leaves empty words
    bounds = np.concatenate([[0], np.cumsum(there)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
    ids = coded.indices.to_numpy()[there].astype(np.int64)
    covered = np.zeros(len(ids) + 1, np.int64)
    if len(ids) >= WINDOW:
        for width in (1, 2, 4):  # number the runs of 2, 4 and 8 words, each by its two halves
            ids = pd.factorize(ids[:-width] * (ids.max() + 1) + ids[width:])[0].astype(np.int64)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        starts = np.flatnonzero(text[: len(ids)] == text[WINDOW - 1 :])
        which = pd.factorize(text[starts] * (ids.max() + 1) + ids[starts])[0]
        again = starts[np.bincount(which)[which] > 1]
        covered[again] += 1
        np.subtract.at(covered, again + WINDOW, 1)
    return per_text(np.cumsum(covered[:-1]) > 0, bounds)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """How many lines of each text hold a word and equal an earlier line."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = lines.flatten().dictionary_encode()
    known = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    which = coded.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(lines)), pc.list_value_length(lines).to_numpy())
    text, which = text[known[which]], which[known[which]]
    first = np.unique(text * (len(known) + 1) + which) // (len(known) + 1)
    return np.bincount(text, minlength=len(lines)) - np.bincount(first, minlength=len(lines))


def base_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the base rules look at. A null text has no words."""
    data, bounds = text_bytes(texts)
    blank = BLANK[data]
    after_blank = np.concatenate([[True], blank[:-1]])[: len(data)]
    after_blank[bounds[:-1][bounds[:-1] < len(data)]] = True
    return {
        "n_words": per_text(~blank & after_blank, bounds),
        "word_chars": per_text(~blank & (data & 0xC0 != 0x80), bounds),
        "n_symbols": per_text(SYMBOL[data], bounds),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(texts),
    }


def base_failed(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Under 20 words, or over 30 per cent of them in repeated runs."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each run of bytes, and the bounds of each text's runs."""
    data, bounds = text_bytes(texts)
    runs = np.zeros(max(0, len(data) - RUN + 1), np.uint32)
    for i in range(RUN):
        runs |= data[i : i + len(runs)].astype(np.uint32) << np.uint32(8 * i)
    hashed = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    whole = text[: len(runs)] == text[RUN - 1 :]
    return hashed[whole].astype(np.int64), np.concatenate([[0], np.cumsum(np.maximum(lengths - RUN + 1, 0))])


@dataclass
class Likeness:
    """``ratios`` are each bucket's log ratio in UNITs; texts with a mean of ``threshold`` or more are kept."""

    ratios: np.ndarray
    threshold: float = -np.inf

    def score(self, texts: pa.Array) -> np.ndarray:
        """Mean log ratio of each text; 0 for texts too short to have a run."""
        found, bounds = buckets(texts)
        return per_text(self.ratios[found], bounds) / np.maximum(np.diff(bounds), 1) / UNIT


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts together; a column ``times`` says how often a text counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in slices(batches, "text"):
            found, bounds = buckets(batch["text"])
            total += np.bincount(found, np.repeat(batch["times"].to_numpy(), np.diff(bounds)), len(total)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["bucket", "n"])

    times = F.col("times") if "times" in docs.columns else F.lit(1)
    counted = docs.select(F.col("text").cast("string"), times.cast("long").alias("times")).mapInArrow(count, "bucket int, n long")
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # one row per bucket at most
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def best_cut(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, slack: float = 0.01) -> float:
    """Where to part good scores from bad ones; without bad scores, nothing is cut.

    ``good`` and ``bad`` count the scores in each of the ascending ``steps``.
    The share of bad scores below the cut less that of good ones comes within
    ``slack`` of the most possible. The lowest such cut is taken: losing a good
    text costs more than keeping a bad one.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    right = (np.cumsum(bad) - bad) / bad.sum() - (np.cumsum(good) - good) / good.sum()
    at = int(np.flatnonzero(right >= right.max() - slack)[0])
    return float(steps[at] + steps[at - 1] + 1) / 2 / STEPS if at else float(steps[0]) / STEPS


def labelled_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, good) of all documents with a quality label."""
    known = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
    return known.join(docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")


def trusted_counts(texts: DataFrame, good: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts that join with ``good``, without a shuffle of these texts.

    Texts that pass a filter of the good ids are counted where they are read.
    This counts some that aren't good, and once only what ``good`` has several
    times; the ids tell which, and only those texts are joined to set it right.
    """
    texts = texts.where("doc_id is not null")
    times = good.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    passed = likely_among(texts.select("doc_id").distinct(), good).join(times, "doc_id", "left")
    amiss = passed.select("doc_id", (F.coalesce("n", F.lit(0)) - 1).alias("times")).where("times <> 0")
    return bucket_counts(likely_among(texts, good)) + bucket_counts(likely_among(texts, amiss).join(amiss, "doc_id"))


def learn_likeness(docs: DataFrame, labelled: DataFrame, smoothing: float = 0.5) -> Likeness:
    """Compare trusted documents, the good ones of ``labelled``, with all of ``docs``.

    The threshold is the cut that tells good from bad labelled documents best
    among those that pass the base rules. Every labelled document counts; what
    comes to the driver has a row per bucket or per step of the score.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    trusted, raw = (c + smoothing for c in (trusted_counts(texts, labelled.where("good")), bucket_counts(texts)))
    likeness = Likeness(np.rint(UNIT * (np.log(trusted / trusted.sum()) - np.log(raw / raw.sum()))).astype(np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            passed = pa.array(~base_failed(base_measures(batch["text"])))
            steps = np.floor(likeness.score(batch["text"]) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(steps)], ["doc_id", "step"]).filter(passed)

    # texts are scored where they are read, and only their scores meet the labels
    scores = texts.mapInArrow(score, "doc_id long, step long").join(labelled, "doc_id")
    counts = scores.groupBy("step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("step")
    likeness.threshold = best_cut(*(counts[c].to_numpy(np.int64) for c in ("step", "good", "bad")))
    return likeness


def judge_quality(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """Base counts, ``base_failed``, ``score`` and ``kept`` for every row; null and empty texts fail the base rules."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            measures, score = base_measures(batch["text"]), likeness.score(batch["text"])
            failed = base_failed(measures)
            columns = [*(measures[c] for c in counts), failed, score, ~failed & (score >= likeness.threshold)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *counts, "base_failed", "score", "kept"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, score double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, schema)


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts for all documents; the trusted ones are those labelled as good."""
    docs = read_table(spark, source_dir, "documents")
    return judge_quality(docs, learn_likeness(docs, labelled_quality(docs, read_table(spark, source_dir, "labels"))))
