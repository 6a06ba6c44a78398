"""Licence scan: documents that are a known licence text, found by canonical digest.

A text is brought to a canonical form (case, punctuation, copyright lines and
equivalent spellings no longer matter) and its digest is looked up among those of
the known licences, so every document costs one pass and one hash join.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that licence texts spell in two ways: found form (a pattern), canonical form.
SPELLINGS = {
    "(sub)?licence(s|d)?": "$1license$2",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "defence": "defense",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "initialis": "initializ",
    "judgement": "judgment",
    "labelled": "labeled",
    "merchantibility": "merchantability",
    "non ?commercial": "noncommercial",
    "non ?infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "https": "http",
}

#: A line that only claims copyright: it names a year or a holder after the word or sign.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright|©|\(c\))[ \t]*(?:(?:©|\(c\)|by)|[0-9<\[{(]|year)[^\n]*$|^[^\p{L}\n]*all rights reserved\.?[ \t]*$"


def canonical(text: Column) -> Column:
    """The text in lower case without copyright lines and punctuation, in one spelling; null counts as empty."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, " ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    respelled = reduce(lambda text, pair: F.regexp_replace(text, rf"\b{pair[0]}", pair[1]), SPELLINGS.items(), out)
    return F.when(out.rlike(rf"\b(?:{'|'.join(SPELLINGS)})"), respelled).otherwise(out)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the licence texts and short notices that come with the library."""
    folder = resources.files("tessera.llm") / "licences"
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    return spark.createDataFrame(sorted(texts), "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id, digest, licence`` of every document; ``licence`` is null where the text is no known licence.

    ``known`` has ``licence, text``; of licences with the same canonical text the
    first by name counts.  Texts without letters and digits (null and empty ones
    too) are no licence.
    """
    form = F.sha2(canonical(F.col("text")).cast("binary"), 256)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    digests = ((known if known is not None else known_licences(docs.sparkSession))
               .select("licence", form.alias("digest")).where(F.col("digest") != nothing)
               .groupBy("digest").agg(F.min("licence").alias("licence")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.select("id", form.alias("digest")).join(digests, "digest", "left").select("id", "digest", "licence")
