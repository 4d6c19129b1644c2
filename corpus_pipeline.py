"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns what it keeps,
in the columns of ``documents``; the last one returns pieces of text as token
ids with their places, from which ``packing.packed_sequences`` makes the
training sequences. Stages are written as tables in between, so a job that is stopped loses
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.language import identify_languages, language_sample, learn_languages
from tallyhouse.llm.line_dedup import remove_widespread_lines
from tallyhouse.llm.ngram_join import ngram_components
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.toxicity import labelled_sample, learn_lexicon, score_toxicity
from tallyhouse.session import written


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose doc_id is in ``rejected``; rows without a doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents go when their toxicity score is 0.3 or more. The lexicon is learned from the labelled ones."""
    lexicon = learn_lexicon(labelled_sample(docs, read_table(spark, source_dir, "labels"), F.lit(True)))
    return _without(docs, written(score_toxicity(docs, lexicon).where("predicted = 1").select("doc_id"), "toxic"))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents go when they are in no learned language: the model knows little of their words, or they have no letter."""
    found = identify_languages(docs, learn_languages(language_sample(docs, F.lit(True))))
    return _without(docs, written(found.where(~F.col("familiar")).select("doc_id"), "unknown-language"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lines found on four sites or more (ten for lines of one or two words) are cut from the pages they decorate."""
    return remove_widespread_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents linked by 80 per cent of their five-word shingles, the one with the smallest doc_id stays."""
    return _without(docs, ngram_components(docs, size=5, percent=80).where("doc_id <> component_id"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, and where each goes in sequences of 2,048 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
