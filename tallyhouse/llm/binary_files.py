"""Binary archives written and read by Spark's own file sources.

Frames are written with the text sink, which gives any storage Spark can
write to and commits whole tasks only, so a lost executor leaves no torn
file. The sink ends every row with a separator; ``FRAME_END`` is an empty
skippable Zstandard frame, which Zstandard readers pass over by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic number 0x184D2A50 and a length of zero, both little-endian; all eight bytes are ASCII.
FRAME_END = b"P*M\x18\x00\x00\x00\x00"


def write_frames(frames: DataFrame, path: str, frames_per_file: int = 0) -> None:
    """Write the binary column ``frame`` row by row, each task's rows in order, into files under ``path``."""
    writer = frames.select(F.col("frame").cast("string")).write.option("lineSep", FRAME_END.decode("ascii"))
    writer.option("maxRecordsPerFile", frames_per_file).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of every non-empty file under ``path``."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
