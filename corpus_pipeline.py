"""From raw documents to packed training sequences, stage by stage.

Every stage works on what the one before kept.  All but the last return the columns
of the documents, so stages can be left out or run on their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, jobs, near_duplicates, packing, perplexity, source_mix
from tessera.session import job_dir
from tessera.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language."""
    judged = perplexity.classify(docs, jobs.trusted_documents(spark, sf_dir))
    return docs.join(judged.where("accepted").select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.deduplicate(docs).where("kept").select("doc.*")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    firsts = near_duplicates.near_duplicates(docs).where("id = class_id").select(F.col("id").alias("doc_id"))
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or drop documents so that the sources have their shares of all words.

    A document of which the mix takes ``k`` times its words and some more comes
    ``k`` times whole and once as its first words up to that number.
    """
    taken = source_mix.mix_sources(docs).where("taken > 0").select("id", "size", "taken").dropDuplicates(["id"])
    words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("left"), F.lit("}+"))
    parts = (docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id") == F.col("id"))
             .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
             .withColumn("left", F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")))
             .withColumn("words", F.when(F.col("left") < F.col("size"), F.regexp_substr(F.col("doc.text"), words))
                         .otherwise(F.col("doc.text"))))
    changed = {"text": F.col("words"), "n_chars": F.length("words").cast("long")}
    return parts.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return packing.pack(docs, packing.byte_encoder(jobs.vocabulary_path())).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``; each stage's result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
