"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept, stored as
Parquet, so a stage can be repeated without those before it. All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import stored
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_rules import judge_quality
from tillhouse.llm.toxicity import fit_toxicity, toxicity_score
from tillhouse.sources.tables import read_table

MAX_TOXICITY = 0.5


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose id is not among the ``doc_id`` of ``unwanted``."""
    return docs.join(unwanted.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_sound(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that break a quality rule or lie far from their peers."""
    return without(docs, judge_quality(docs).where(~F.col("kept")))


def keep_civil(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < MAX_TOXICITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")))


def keep_unseen(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, find_contamination(docs, read_table(spark, source_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    _, places = pack_documents(docs)
    return places


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_sound),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
