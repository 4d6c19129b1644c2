"""The corpus pipeline stage by stage, and as a whole."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.packing import packed_sequences
from tallyhouse.session import written


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """The documents before the first stage and after each one."""
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), name)
        found[name] = docs
    return found


def test_filtering_stages_keep_the_columns(stages):
    for name in ("toxicity", "language", "line_dedup", "near_duplicates"):
        assert stages[name].columns == stages["documents"].columns


def test_toxicity_stage_drops_toxic_documents_only(spark, data_root, stages):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    kept = stages["toxicity"].select("doc_id", F.lit(1).alias("kept"))
    shares = {r.toxic: r.kept for r in labels.join(kept, "doc_id", "left").groupBy("toxic").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("kept")).collect()}
    assert shares[0] >= 0.97 and shares[1] <= 0.15  # of 17 toxic ones, two hold no word that the rest teach


def test_line_stage_only_cuts_lines(stages):
    before = stages["language"].select("doc_id", F.split("text", "\n").alias("before"))
    both = stages["line_dedup"].select("doc_id", F.split("text", "\n").alias("after")).join(before, "doc_id")
    assert both.count() == stages["language"].count()
    assert both.where(F.size(F.array_except("after", "before")) > 0).count() == 0
    assert both.where(F.size("after") < F.size("before")).count() > 0


def test_one_document_of_each_text_stays(stages):
    kept = stages["near_duplicates"]
    assert 0 < kept.count() < stages["line_dedup"].count()
    assert kept.where("text is not null and text <> ''").groupBy("text").count().where("count > 1").count() == 0
    texts = stages["line_dedup"].where("text <> ''").select("text").distinct()
    assert texts.count() > kept.select("text").distinct().count()  # near copies go too


def test_packed_pieces_make_whole_sequences(stages):
    packed = stages["packing"]
    assert packed.select("doc_id").distinct().count() == stages["near_duplicates"].count()
    assert packed.where("length <> size(ids)").count() == 0
    sizes = packed_sequences(packed).select(F.size("ids").alias("n"))
    total, most, sequences = sizes.agg(F.sum("n"), F.max("n"), F.count("n")).first()
    assert most <= 2048 and total == packed.agg(F.sum("length")).first()[0]
    assert sequences <= -(-total // 2048) + 1
