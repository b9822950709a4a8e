"""From raw documents to training ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the corpus tables, and works on all
that the stage before it kept.  Its result must be written before the next stage begins, which deletes what
the one before had stored for its own steps.  ``run`` writes and rereads every stage's result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.classifier import classified
from relaykit.llm.line_chunks import without_repeated_chunks
from relaykit.llm.mixing import mixed_sources
from relaykit.llm.near_duplicates import near_duplicates
from relaykit.llm.pieces import MODEL, encoded
from relaykit.llm.tables import Scratch, corpus, stored, tokenizer_file

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_scratch = Scratch()


def tidy(stage: Stage) -> Stage:
    """``stage``, with the intermediate tables of the stage before it deleted first."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        _scratch.clear(spark)
        with _scratch.open():
            return stage(spark, docs, root)

    return run_stage


@tidy
def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return classified(docs, corpus(spark, root, "labels")).where("__kept").select(docs.columns)


@tidy
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Passages stay in the first document that has them.  Documents left without any text go."""
    cut = without_repeated_chunks(docs).where("removed_chunks = 0 or text rlike '\\\\S'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_chunks") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


@tidy
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix uses it.  Documents without an id are never drawn."""
    uses = mixed_sources(docs).groupBy("doc_id").agg(F.max("uses").alias("__uses")).where("__uses > 0")
    return docs.join(uses, "doc_id").withColumn("__use", F.explode(F.sequence(F.lit(1), "__uses"))).select(docs.columns)


@tidy
def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each text."""
    return encoded(docs, tokenizer_file(MODEL))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
