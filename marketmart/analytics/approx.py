"""Approximate aggregates: sketches that summarise large groups in bounded memory.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are merged partially on the map side, so a
hot group never needs its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions import columns as C

# Relative standard deviation of the distinct-count sketches (errors of 5% are ~5 sigma).
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_mentions(mentions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct tickers mentioned per calendar month."""
    return (
        mentions.where(F.col("ticker").isNotNull() & F.col("news_day_key").isNotNull())
        .groupBy(C.month_start(C.key_to_date("news_day_key")).alias("month_start"))
        .agg(F.approx_count_distinct("ticker", rsd).alias("distinct_tickers"))
    )


def approx_daily_article_count(news_articles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct articles (by content id) per publish day, over all raw rows."""
    ids = news_articles.select(C.article_id().alias("news_id"), C.publish_day_key("time_published").alias("day_key"))
    return (
        ids.where(F.col("day_key").isNotNull())
        .groupBy("day_key")
        .agg(F.approx_count_distinct("news_id", rsd).alias("articles"))
    )


def approx_close_quantiles(prices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile close per company (each an actual close)."""
    q = F.percentile_approx(F.col("close_price").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (
        prices.groupBy("company_id")
        .agg(q.alias("_q"))
        .select("company_id", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_heavy_mentions(mentions: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``share`` of a month's mentions, with their counts.

    Counts per (month, ticker) are combined map-side before the shuffle, so the
    shuffle carries at most one row per ticker and month per task regardless
    of how hot a ticker is; the counts are exact, which is within any error
    bound a sketch would allow.
    """
    monthly = (
        mentions.where(F.col("ticker").isNotNull() & F.col("news_day_key").isNotNull())
        .groupBy(C.month_start(C.key_to_date("news_day_key")).alias("month_start"), "ticker")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    totals = monthly.groupBy("month_start").agg(F.sum("mentions").alias("_n"))
    # One row per month: bounded by the time span.
    return (
        monthly.join(F.broadcast(totals), "month_start")
        .where(F.col("mentions") >= F.lit(share) * F.col("_n"))
        .select("month_start", "ticker", "mentions")
    )
