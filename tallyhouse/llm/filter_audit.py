"""What a chain of document filters removes, for every order in which they could run.

Each document becomes a mask of the filters it fails, so a whole part of the
corpus is at most ``2 ** filters`` cells. A Gray-code walk then visits every
set of filters and switches one on or off at a time: each cell counts how many
active filters it fails, and the survivors change only by cells whose count
leaves or reaches zero. The survivors of all sets are kept, and what a filter
removes in any order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table
from tallyhouse.session import written

BLANKS = r"[\x20\x09-\x0D]+"
#: The filters of :func:`failing_documents`: too few words, too few different ones, shouting, symbols, copies.
FILTERS = "ABCDE"


def failing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic) of each document; bit i of ``mask`` says that it fails the i-th of FILTERS.

    A: under 200 words. B: under half of the words differ. C: over 3 per cent
    of the characters are A-Z. D: holds one of ``#$%&*|``. E: a document with
    a smaller doc_id has the same text, wherever it is.

    ``part`` is the language. A null text counts as empty, a null language as
    an empty string. A row without a doc_id is nobody's copy and has no
    label. Of repeated labels the largest count.
    """
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", BLANKS), ""))
    fails = [
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    mask = sum((F.shiftleft(fail.cast("int"), i) for i, fail in enumerate(fails)), F.lit(0))
    judged = written(words.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), "masks")
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left").select(
        "part",
        (F.col("mask") + F.shiftleft(copy.cast("int"), len(fails))).alias("mask"),
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
    )


def survivors_of_all_sets(cells: np.ndarray) -> np.ndarray:
    """Row s: what is left of ``cells`` when the filters in the bits of s are active. Row m of ``cells`` fails those of m."""
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    left = np.empty_like(cells)
    active, running = 0, cells.sum(axis=0)
    left[0] = running
    for step in range(1, len(cells)):
        toggled = step & -step
        active ^= toggled
        touched = masks & toggled > 0
        if active & toggled:
            running = running - cells[touched & (failures == 0)].sum(axis=0)
            failures[touched] += 1
        else:
            failures[touched] -= 1
            running = running + cells[touched & (failures == 0)].sum(axis=0)
        left[active] = running
    return left


def audit_orders(failing: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from (part, mask, good, toxic) rows.

    ``filter`` runs at ``step`` of ``filter_order``. ``kept`` documents pass
    it, ``removed`` ones fall to it, ``redundant`` ones fail it but are gone
    already, and ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are the removed ones with those marks. ``shapley`` adds up
    what the filter removes over all orders. No documents give no rows.
    """

    def audit(key: tuple, table: pa.Table) -> pa.Table:
        cells = np.zeros((1 << len(filters), 3), np.int64)
        cells[table["mask"].to_numpy()] = np.stack([table[c].to_numpy() for c in ("n", "good", "toxic")], axis=1)
        left = survivors_of_all_sets(cells)
        masks = np.arange(len(cells))
        failing_one = [int(cells[masks >> f & 1 > 0, 0].sum()) for f in range(len(filters))]
        shapley = [0] * len(filters)
        rows = []
        for order in permutations(range(len(filters))):
            active = 0
            for step, f in enumerate(order, 1):
                lost = left[active] - left[active | 1 << f]
                active |= 1 << f
                removed, good, toxic = lost.tolist()
                shapley[f] += removed
                rows.append(["".join(filters[i] for i in order), step, f, int(left[active, 0]), removed, failing_one[f] - removed, int(cells[1 << f, 0]), good, toxic])
        columns = [pa.array(c) for c in zip(*rows)]
        which = columns[2].to_pylist()
        columns[1], columns[2] = columns[1].cast(pa.int32()), pa.array([filters[f] for f in which])
        part = pa.array([key[0].as_py()] * len(rows), pa.string())
        return pa.table([part, *columns, pa.array([shapley[f] for f in which])], [c.split()[0] for c in schema.split(", ")])

    schema = "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    count = lambda c: F.sum(F.col(c).cast("long")).alias(c)
    cells = failing.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), count("good"), count("toxic"))
    return cells.groupBy("part").applyInArrow(audit, schema)


def filter_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five filters over all documents, audited per language in all 120 orders."""
    return audit_orders(failing_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")))
