"""Vector columns as arrays of one length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vec): vectors without nulls, NaN or infinities, as doubles.

    Shorter vectors are filled up with zeros. Of several vectors with one id
    the greatest counts, so every id has one vector; rows without an id are
    left out.
    """
    vec = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = vectors.select(F.col(id_col).cast("long").alias("id"), vec.alias("vec")).where("id is not null and vec is not null").where(~F.exists("vec", bad))
    longest = good.agg(F.max(F.size("vec"))).first()[0] or 0
    return good.groupBy("id").agg(F.max("vec").alias("vec")).select(
        "id", F.concat("vec", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vec"))).alias("vec")
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
