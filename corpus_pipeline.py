"""Prepare the document table for training: identify languages, drop near copies, redact secrets, mix and pack.

Each stage takes the session, the documents that its predecessor kept, and the folder of the
other tables.  ``run`` writes each stage's result as Parquet and reads it back for the next,
so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import language, mixing, packing, secret_scan, simhash
from marketmart.llm.common import saved, table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (no text, or no letter in it); ``lang`` becomes the language found."""
    found = language.identify(docs, language.language_profiles(docs))
    kept = found.filter(F.col("lang_pred") != language.UNDETERMINED)
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def _with_row(docs: DataFrame, name: str) -> DataFrame:
    """The documents with a number of their own in ``_row``, as ids can be null or repeated."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), name)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents with close SimHash fingerprints, keep the one with the least id.

    Exactly one row of each group stays, also where rows share an id or have none.
    """
    rows = _with_row(docs, "rows-to-compare")
    groups = simhash.near_duplicates(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by their kind; every document stays."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that each source has its share of the words, good ones first."""
    quality = mixing.quality_weights(table(spark, sf_dir, "labels"))
    rows = _with_row(docs, "rows-to-mix")
    return mixing.mixed_documents(rows, saved(mixing.plan_mix(rows, quality, row="_row"), "mix"), "_row").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and give every piece its place in a training sequence."""
    return packing.pack_documents(docs, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_identified),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces with their token ids."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
