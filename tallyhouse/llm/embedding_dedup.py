"""Near-duplicate vectors by cosine, from int8 tile products with error bounds.

Equal vectors are collapsed first. The rest are dealt to blocks, and every two
blocks meet in one task, tile by tile. The blocks are as few as keep all cores
busy and a task's memory bounded, since each vector is copied once per block. A
tile product is taken over vectors quantised to 8 bits. Each vector's rounding
error is known, which bounds how far a product can be off; only pairs whose
bounds enclose the threshold are computed again in double precision. A task
returns counts and enough links to join what belongs together, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table
from tallyhouse.llm.vectors import matrix, usable_vectors
from tallyhouse.operators.components import connected_components
from tallyhouse.session import written

TILE = 2048
#: Blocks that many vectors are dealt to, if a block then holds no more than BLOCK_NUMBERS components.
BLOCKS = 8
BLOCK_NUMBERS = 1 << 22


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of what rounding took from each vector."""
    scale = np.maximum(np.abs(units).max(axis=1, initial=0), 1e-300) / 127
    codes = np.rint(units / scale[:, None])
    error = np.linalg.norm(units - codes * scale[:, None], axis=1) + 1e-12
    return codes.astype(np.int8), scale, error


def links_between(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``a`` and ``b`` have a cosine of at least ``threshold``, as a boolean matrix."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    # products of 8-bit codes add up exactly in single precision for 1,000 dimensions, in double beyond
    wide = np.float32 if a.shape[1] <= 1000 else np.float64
    about = (qa.astype(wide) @ qb.astype(wide).T).astype(np.float64) * sa[:, None] * sb
    # <a, b> - <a', b'> = <a', b - b'> + <a - a', b>, with |a'| <= 1 + |a - a'| and |b| = 1
    bound = (1 + ea)[:, None] * eb + ea[:, None] + 1e-12
    found = about - bound >= threshold
    i, j = np.nonzero((about + bound >= threshold) & ~found)
    for k in range(0, len(i), 1 << 16):
        x, y = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
        found[x, y] = np.einsum("nd,nd->n", a[x], b[y]) >= threshold
    return found


def forest(found: np.ndarray) -> np.ndarray:
    """For each row and then each column of a boolean matrix of links, the first row or column it is joined with."""
    rows, columns = found.shape
    label = np.arange(rows + columns)
    while True:
        of_rows = np.where(found, label[rows:], rows + columns).min(axis=1, initial=rows + columns)
        new = np.concatenate([np.minimum(label[:rows], of_rows), label[rows:]])
        of_columns = np.where(found, new[:rows, None], rows + columns).min(axis=0, initial=rows + columns)
        new[rows:] = np.minimum(new[rows:], of_columns)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def block_count(vectors: int, dimensions: int) -> int:
    """How many blocks to deal the vectors to, and so how often each one is copied."""
    rows = max(TILE, BLOCK_NUMBERS // max(dimensions, 1))
    return max(1, min(BLOCKS, -(-vectors // TILE)), -(-vectors // rows))


def tile_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links, joined) from (id, copies, unit): parts of how many vectors each one is linked with, and ones it is joined with."""
    n, dimensions = vectors.agg(F.count(F.lit(1)), F.max(F.size("unit"))).first()
    blocks = block_count(n, dimensions or 0)
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "unit"
    )

    def multiply(key: tuple, table: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        block = table["block"].to_numpy()
        ids, copies, units = table["id"].to_numpy(), table["copies"].to_numpy(), matrix(table["unit"])
        first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
        n_links = np.zeros(len(ids), np.int64)
        joins = [np.empty((2, 0), np.int64)]
        for x in range(0, len(first), TILE):
            for y in range(x if i == j else 0, len(second), TILE):
                a, b = first[x : x + TILE], second[y : y + TILE]
                found = links_between(units[a], units[b], threshold)
                same = i == j and x == y
                if same:
                    np.fill_diagonal(found, False)
                linked = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
                if not len(linked[0]):
                    continue
                found, a, b = found[np.ix_(*linked)], a[linked[0]], b[linked[1]]
                n_links[a] += found @ copies[b]
                if not same:
                    n_links[b] += copies[a] @ found
                both = np.concatenate([a, b])
                joins.append(np.stack([ids[both], ids[both[forest(found)]]]))
        node, joined = np.concatenate(joins, axis=1)
        counted, apart = np.flatnonzero(n_links), node != joined
        return pa.table({
            "id": np.concatenate([ids[counted], node[apart]]),
            "n_links": np.concatenate([n_links[counted], np.zeros(apart.sum(), np.int64)]),
            "joined": np.concatenate([ids[counted], joined[apart]]),
        })

    return pairs.groupBy("i", "j").applyInArrow(multiply, "id long, n_links long, joined long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every id, linking vectors with a cosine of at least ``threshold``.

    ``component_id`` is the smallest id that links lead to, and ``kept`` says
    that it is the row's own. Vectors that are null, zero, or hold a null or
    non-finite component link with nothing; see ``usable_vectors`` for
    repeated ids and unequal lengths.
    """
    squares = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)
    largest = F.array_max(F.transform("vec", F.abs))
    usable = usable_vectors(vectors, id_col, vector_col).where(largest > 0).withColumn("vec", F.transform("vec", lambda x: x / largest))
    usable = usable.withColumn("norm", F.sqrt(squares)).select("id", F.transform("vec", lambda x: x / F.col("norm")).alias("unit"))
    usable = written(usable, "vectors")
    firsts = written(usable.groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "copies", "unit"), "distinct-vectors")
    tiles = written(tile_links(firsts, threshold), "tile-links")
    counts = tiles.groupBy("id").agg(F.sum("n_links").alias("links"))
    components = connected_components(tiles.where("id <> joined").select("id", "joined"))
    first = firsts.join(counts, "id", "left").join(components, F.col("id") == components["node"], "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    found = usable.join(first, "unit").drop("unit")  # a vector with very many copies is split over tasks here
    every = vectors.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    component = F.coalesce("component_id", "id")
    return every.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def near_duplicate_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
