"""Jobs that apply the text operators to whole tables.

Each takes a session and the folder that holds the tables ``documents``,
``labels``, ``benchmark`` and ``pages`` as Parquet, and returns one table
with an integer id in every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import chat, packing, warc
from tillhouse.llm.columns import id_fold, stored
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language_id import fit_language_model, identify_language
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import fingerprint_text, near_duplicates
from tillhouse.llm.periodic_runs import find_runs
from tillhouse.llm.quality_model import fit_quality_model, quality_score, statistics
from tillhouse.llm.quality_rules import judge_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.toxicity import fit_toxicity, toxicity_score
from tillhouse.session import fresh_dir
from tillhouse.sources.tables import read_table

N_SHARDS = 8


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    held_out = id_fold("doc_id", 4) == 2
    model = fit_language_model(docs.where(~held_out))
    found = identify_language(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how well it matches."""
    return find_contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = id_fold("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = id_fold("doc_id", 4) == 2
    described = stored(docs.select("doc_id", statistics(F.col("text")).alias("stats")), "document_statistics")
    model = fit_quality_model(described, labels.where(~held_out))
    scored = described.select("doc_id", held_out.alias("held_out"), quality_score(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    _, places = packing.pack_documents(read_table(spark, source_dir, "documents"))
    return places


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, alike in length and language."""
    docs = read_table(spark, source_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    # Languages have no order; a hash spreads them over the dimension.
    language = F.pmod(F.crc32(F.coalesce("lang", F.lit(""))), F.lit(9973))
    placed = assign_shards(docs, {"length": F.log2(size), "language": language}, size, N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The counts, the distance from its peers and the verdict for every document."""
    return judge_quality(read_table(spark, source_dir, "documents"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives and describe the records as read back from them."""
    index = warc.write_archives(read_table(spark, source_dir, "pages"), fresh_dir(spark, "archives"))
    return warc.read_records(index).drop("payload", "url")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned texts, read back from the formatted conversations."""
    formatted = chat.format_conversations(turns)
    return formatted.select(
        "conv_id", chat.digests(*[F.col(c) for c in ("formatted", "starts", "ends", "mask")]).alias("d")
    ).select("conv_id", "d.*")


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is taken when sources weigh 3, 1 and 2 in turn and the mix holds 1.5 times all words."""
    docs = read_table(spark, source_dir, "documents")
    return mix_sources(docs, weights=(3.0, 1.0, 2.0), total_share=1.5, max_epochs=2.0)


def digest_runs(docs: DataFrame) -> DataFrame:
    """The most repetitive run of each document, with digests of all its runs and of its text without their repeats.

    The most repetitive run has the greatest length for its period; of several,
    the one that starts first counts. A document without runs has nulls for it.
    """

    def more_repetitive(best: Column, run: Column) -> Column:
        better = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(better, run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), more_repetitive)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        find_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
