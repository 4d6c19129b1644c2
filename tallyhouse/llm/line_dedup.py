"""Removal of lines that repeat across many sites: menus, licences, notices.

A line's spread is the number of distinct sites it occurs on. HyperLogLog
sketches estimate it for all lines in one aggregation whose state stays small
however common a line is. Only lines whose estimate is within the sketch's
error of the limit are counted exactly.

Two kinds of lines spread without being boilerplate: lines of one or two words,
which different authors write by chance, have a higher limit, and lines of
copied pages are told by the few different pages they are on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table, set_aside
from tallyhouse.session import written

LOG_REGISTERS = 10
#: Four standard errors of a sketch with 2 ** LOG_REGISTERS registers.
MARGIN = 4 * 1.04 / 2 ** (LOG_REGISTERS / 2)
#: Sites that a line of one or two words must be on at least.
SHORT_LINE_SITES = 10
#: Pages with different lines that boilerplate is on at least.
MIN_PAGES = 3


def plain_lines(text: str) -> Column:
    """The lines without case, outer white space and runs of it."""
    return F.transform(F.split(text, "\n"), lambda line: F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def line_keys(text: str) -> Column:
    """What makes two lines the same, for each line. Null for blank lines."""
    return F.transform(plain_lines(text), lambda line: F.when(line != "", F.xxhash64(line)))


def widespread_lines(docs: DataFrame, min_sites: int, site_col: str) -> DataFrame:
    """(doc_id, key, boilerplate) for the lines of each document that occur on enough sites.

    ``boilerplate`` is false for lines that only copies of one or two pages have.
    """
    marked = lambda line: F.when(line != "", F.struct(F.xxhash64(line).alias("key"), line.like("% % %").alias("long")))
    pages = docs.select("doc_id", F.col(site_col).cast("string").alias("site"), F.array_distinct(F.transform(plain_lines("text"), marked)).alias("lines"))
    lines = pages.select("doc_id", "site", F.xxhash64("lines").alias("page"), F.explode("lines").alias("line")).where("line is not null").select("doc_id", "site", "page", "line.*")
    limit = F.when(F.col("long"), min_sites).otherwise(max(min_sites, SHORT_LINE_SITES))
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS)))
    spread = lines.groupBy("key", "long").agg(sites.alias("sites")).select("key", "sites", limit.alias("limit"))
    spread = written(spread.where(F.col("sites") >= F.col("limit") * (1 - MARGIN)), "spread")
    found = written(lines.drop("long").join(spread, "key"), "found")
    sure = F.col("sites") > F.col("limit") * (1 + MARGIN)
    exact = found.where(~sure).select("key", "limit", "site").distinct().groupBy("key", "limit").agg(F.count("site").alias("sites"))
    wide = spread.where(sure).select("key").unionByName(exact.where(F.col("sites") >= F.col("limit")).select("key"))
    different = F.hll_sketch_estimate(F.hll_sketch_agg("page", F.lit(LOG_REGISTERS)))  # exact for numbers as small as MIN_PAGES
    wide = written(wide.join(found.groupBy("key").agg((different >= MIN_PAGES).alias("boilerplate")), "key"), "widespread")
    return found.where("doc_id is not null").join(wide, "key").select("doc_id", "key", "boilerplate")


def remove_widespread_lines(docs: DataFrame, min_sites: int = 4, site_col: str = "source") -> DataFrame:
    """``docs`` without the boilerplate found on ``min_sites`` sites or more, with ``lines_removed`` as a last column.

    A document in which every line is that widespread is a copy of a page, not
    a page with boilerplate. It stays whole: cutting it would lose its text
    from all its copies.

    Null and empty texts stay as they are, and so do rows without a doc_id.
    Rows without a site count for no site. Other columns are kept; one named
    ``lines_removed`` is replaced.
    """
    keys_where = lambda condition: F.collect_set(F.when(condition, F.col("key")))
    wide = widespread_lines(docs, min_sites, site_col).groupBy("doc_id").agg(keys_where(F.lit(True)).alias("_wide"), keys_where(F.col("boilerplate")).alias("_cut"))
    lines = F.split("text", "\n")
    keys = F.when(F.size("_cut") > 0, line_keys("text"))
    found = docs.select("doc_id", "text", set_aside(docs, "doc_id", "text")).join(wide, "doc_id", "left").withColumn("_keys", keys)
    has_own = F.size(F.array_except(F.array_compact("_keys"), "_wide")) > 0
    known = lambda i: F.coalesce(F.array_contains("_cut", F.get("_keys", i)), F.lit(False))
    found = found.withColumn("_kept", F.when(has_own, F.filter(lines, lambda _, i: ~known(i))))
    removed = F.when(F.col("_kept").isNotNull(), F.size(lines) - F.size("_kept")).otherwise(0)
    text = F.coalesce(F.array_join("_kept", "\n"), "text")
    own = {"doc_id": F.col("doc_id"), "text": text.alias("text")}
    columns = [own[c] if c in own else F.col("others").getField(c).alias(c) for c in docs.columns if c != "lines_removed"]
    return found.select(*columns, removed.cast("int").alias("lines_removed"))


def remove_widespread_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return remove_widespread_lines(read_table(spark, source_dir, "documents"))
