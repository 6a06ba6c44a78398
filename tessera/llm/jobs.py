"""Runnable jobs of the training-data operators: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (chunk_dedup, exact_dedup, hard_negatives, licence_texts, line_cleaning, near_duplicates, packing,
                         perplexity, personal_data, phrase_counts, repeated_spans, source_mix, vector_tree)
from tessera.sources.tables import read_table


def chunk_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated content-defined chunks from all documents; one row per document."""
    out = chunk_dedup.remove_repeated_chunks(read_table(spark, root, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_bytes", "n_repeated", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    rows = read_table(spark, root, "embeddings")
    return vector_tree.search(rows, rows.where("vec_id % 20 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts per kind and the spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, personal_data.KINDS)), s["kind"]).alias("n"),
                               s["kind"].alias("kind"), s["stop"].alias("stop"))
    every = F.array_sort(F.transform(F.concat("base", "added"), order))
    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in personal_data.KINDS],
                        F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), _joined(every).alias("spans"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources takes of every document."""
    return source_mix.mix_sources(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside, and the one that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return exact_dedup.deduplicate(docs).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                                                F.col("digest").alias("text_sha256"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """``id`` of documents labelled good and not toxic."""
    return read_table(spark, root, "labels").where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("id"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document and whether it is accepted."""
    return perplexity.classify(read_table(spark, root, "documents"), trusted_documents(spark, root)).withColumnRenamed("id", "doc_id")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_job(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2048."""
    pieces = packing.pack(read_table(spark, root, "documents"), packing.byte_encoder(vocabulary or vocabulary_path()))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def repeated_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove all byte strings of 400 bytes that occur more than once; one row per document."""
    return repeated_spans.remove_repeated_spans(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicate documents and number of links of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def licence_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are a known licence text."""
    return licence_texts.find_licences(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of every language of the documents."""
    return phrase_counts.collocations(read_table(spark, root, "documents"))


def hard_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, by inner products of components in 256ths.

    Every seventh row carries the next label, so that labels also disagree with
    the clusters that they came from.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").where(v.isNotNull() & finite).select(
        F.col("vec_id").alias("id"), label.alias("label"), F.transform(v, lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    return hard_negatives.hard_negatives(rows, "id % 100 = 0")


def line_cleaning_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it stays once failing lines are removed."""
    return line_cleaning.clean_lines(read_table(spark, root, "documents")).drop("cleaned").withColumnRenamed("id", "doc_id")
