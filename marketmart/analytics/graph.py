"""The ticker co-mention graph: connected clusters and PageRank centrality.

Edges come from pairs of distinct tickers inside one article, counted per
pair with a partial aggregation.  Both algorithms iterate with DataFrame
joins and aggregations; every few rounds the state is checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor only
recomputes the last few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.session import work_root

# Rounds between checkpoints of iterative state.
CHECKPOINT_EVERY = 5


def article_tickers(article_winners: DataFrame) -> DataFrame:
    """Each article's distinct, non-NULL mentioned tickers, sorted (no shuffle: one row per article)."""
    tickers = F.filter(F.transform("ticker_sentiment", lambda m: m["ticker"]), lambda t: t.isNotNull())
    return article_winners.select("news_id", F.array_sort(F.array_distinct(tickers)).alias("tickers"))


def comention_edges(article_winners: DataFrame) -> DataFrame:
    """Undirected co-mention edges (a < b) with the number of articles mentioning both.

    Pairs are formed inside each article's own ticker list and counted with a
    partial aggregation, so a hot ticker only adds map-side counts.
    """
    t = F.col("tickers")
    pairs = F.flatten(
        F.transform(t, lambda a, i: F.transform(F.slice(t, i + 2, F.size(t)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    edges = article_tickers(article_winners).where(F.size(t) > 1).select(F.explode(pairs).alias("_e"))
    return edges.groupBy(F.col("_e.a").alias("a"), F.col("_e.b").alias("b")).agg(F.count(F.lit(1)).alias("weight"))


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round takes the smallest label among a node's neighbours, then jumps
    pointers (a node adopts its label's own label).  Labels are always nodes
    of the same component and only decrease, so the result is exact; the jump
    makes long chains converge in about log(diameter) rounds instead of one
    round per hop.
    """
    spark = edges.sparkSession
    work_root(spark)
    directed = _both_directions(edges).select("src", "dst").checkpoint()
    labels = directed.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for round_no in count(1):
        proposals = directed.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("label").alias("proposal")
        )
        best = proposals.groupBy("node").agg(F.min("proposal").alias("proposal"))
        spread = labels.join(best, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("proposal"), F.col("label"))).alias("label")
        )
        parents = spread.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        updated = spread.join(parents, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label")
        )
        updated = updated.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else updated.cache()
        changed = (
            updated.join(labels.withColumnRenamed("label", "_old"), "node")
            .where(F.col("label") != F.col("_old"))
            .count()
        )
        labels.unpersist()
        labels = updated
        if changed == 0:
            break
    return labels


def comention_components(article_winners: DataFrame, min_articles: int = 3) -> DataFrame:
    """Tickers linked by at least ``min_articles`` shared articles, grouped into components."""
    edges = comention_edges(article_winners).where(F.col("weight") >= min_articles)
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("ticker"), F.col("label").alias("component"), "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Weighted PageRank on an undirected weighted graph; ranks sum to 1.

    Each node splits its rank over its neighbours in proportion to edge
    weight; the teleport share is uniform.  Iterates until the L1 change
    falls below ``tolerance``, which it always does: each round shrinks it by ``damping``.
    """
    spark = edges.sparkSession
    work_root(spark)
    directed = _both_directions(edges)
    out_weight = directed.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = (
        directed.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")).checkpoint()
    )
    nodes = transitions.select(F.col("src").alias("node")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "ticker string, rank double")
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    teleport = (1.0 - damping) / n
    for round_no in count(1):
        flow = transitions.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("_in")
        )
        updated = nodes.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
        )
        updated = updated.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else updated.cache()
        delta = updated.join(ranks.withColumnRenamed("rank", "_old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))
        ).first()[0]
        ranks.unpersist()
        ranks = updated
        if delta is not None and delta < tolerance:
            break
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("node").alias("ticker"), (F.col("rank") / F.lit(total)).alias("rank"))


def ticker_rank(article_winners: DataFrame) -> DataFrame:
    """PageRank of tickers on the co-mention graph weighted by shared articles."""
    return pagerank(comention_edges(article_winners))
