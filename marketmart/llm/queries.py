"""Queries that run the corpus operators over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import (
    benchmark_matches,
    digest,
    filter_audit,
    katz,
    language,
    mixing,
    packing,
    ranked_search,
    repeats,
    secret_scan,
    simhash,
    spherical,
    toxicity,
)
from marketmart.llm.common import fold, saved, table


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles of four fifths of the labelled documents."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    profiles = language.language_profiles(docs.filter(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents' sources to weights; documents labelled good tend to be taken first."""
    return mixing.plan_mix(table(spark, folder, "documents"), mixing.quality_weights(table(spark, folder, "labels")))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with that copy and the next document."""
    return digest.compare_with_edits(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are within four bits, directly or in chains."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for credentials."""
    return secret_scan.scan(table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 400 bytes or more that repeat anywhere in the documents."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of one label whose cosine is at least 0.93, and group them."""
    return spherical.near_duplicates(table(spark, folder, "embeddings"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model of six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    scores = katz.score(table(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its nearest neighbours among four fifths of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 5) == 0
    index = toxicity.build_index(docs, table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_documents(docs.select("doc_id", held_out.alias("held_out"), "text"), index).drop("text")


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents for each benchmark item and return its 50 best."""
    return ranked_search.search(ranked_search.build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Apply five document filters in every order and count, for each language, what each step removes."""
    judged = filter_audit.judge(table(spark, folder, "documents"))
    return filter_audit.audit_orders(filter_audit.mask_counts(judged, table(spark, folder, "labels")))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Tell for every document how many of its words stand in passages of benchmark items, and of which items.

    ``n_items_near`` also counts items whose passages occur only with words a little out of place.
    """
    index = benchmark_matches.build_index(table(spark, folder, "documents"))
    items = saved(table(spark, folder, "benchmark").select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "items")
    matches = saved(benchmark_matches.find_matches(index, items), "benchmark-matches")
    name = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    of = matches.join(items.select("item", name.alias("name")), "item").groupBy("shard", "doc")
    of = of.agg(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("name")))).alias("names"), F.count_distinct("name").alias("near"))
    hit = benchmark_matches.covered_words(matches.filter("exact"))
    rows = benchmark_matches.documents(index).join(of, ["shard", "doc"], "left").join(hit, ["shard", "doc"], "left")
    names = F.coalesce("names", F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("near", F.lit(0)).cast("long").alias("n_items_near"),
    )
