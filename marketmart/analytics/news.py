"""News and sentiment analyses over the news dimension and the sentiment and topic facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.analytics.prices import series
from marketmart.functions import columns as C
from marketmart.operators.dimensions import DIM_COMPANIES_SQL, DIM_NEWS_SQL
from marketmart.operators.facts import FACT_COMPANY_SENTIMENT_SQL, FACT_NEWS_TOPIC_SQL, FACT_STOCK_PRICE_SQL
from marketmart.operators.staging import MENTIONS_SQL

# Labels counted as bullish or bearish in per-company sentiment.
BULLISH_LABELS = ("Bullish", "Somewhat-Bullish")
BEARISH_LABELS = ("Bearish", "Somewhat-Bearish")


def _mood(score, band: float):
    return F.when(score >= band, "bullish").when(score <= -band, "bearish").otherwise("neutral")


def market_sentiment(dim_news: DataFrame, band: float = 0.15) -> DataFrame:
    """Mean article sentiment per publish day, labelled bullish, bearish or neutral."""
    score = F.col("news_overall_sentiment_score")
    daily = (
        dim_news.withColumn("day_key", C.date_to_key(F.to_date("news_time_published")))
        .groupBy("day_key")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.avg(score).alias("mean_score"),
            F.count(F.when(score >= band, 1)).alias("bullish_articles"),
            F.count(F.when(score <= -band, 1)).alias("bearish_articles"),
            F.count(F.when((score > -band) & (score < band), 1)).alias("neutral_articles"),
        )
    )
    return daily.select(
        "day_key",
        "articles",
        "mean_score",
        _mood(F.col("mean_score"), band).alias("label"),
        "bullish_articles",
        "bearish_articles",
        "neutral_articles",
    )


def top_topics(scored_topics: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` topics per month by summed relevance, with relevance-weighted sentiment.

    ``scored_topics`` are topic facts with their article's overall ``score``.
    """
    rel = F.col("topic_relevance_score")
    monthly = (
        scored_topics.withColumn("month_start", C.month_start(C.key_to_date("day_key")))
        .groupBy("month_start", "topic_name")
        .agg(
            F.sum(rel).alias("total_relevance"),
            F.count(F.lit(1)).alias("articles"),
            F.sum(rel * F.col("score")).alias("_weighted"),
        )
        .withColumn("weighted_sentiment", C.safe_ratio(F.col("_weighted"), F.col("total_relevance")))
    )
    w = Window.partitionBy("month_start").orderBy(F.col("total_relevance").desc(), F.col("topic_name").asc())
    return (
        monthly.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month_start", "rank", "topic_name", "total_relevance", "articles", "weighted_sentiment")
    )


def sentiment_distribution(dim_news: DataFrame) -> DataFrame:
    """Count and share of articles by source and label (NULL is its own group)."""
    counts = dim_news.groupBy(
        F.col("news_source").alias("source"), F.col("news_overall_sentiment_label").alias("label")
    ).agg(F.count(F.lit(1)).alias("articles"))
    per_source = Window.partitionBy("source")
    return counts.withColumn("share", F.try_divide(F.col("articles"), F.sum("articles").over(per_source)))


def daily_company_sentiment(fact_company_sentiment: DataFrame) -> DataFrame:
    """Mentions, mean and relevance-weighted sentiment and label counts per company and day."""
    rel, score, label = F.col("relevance_score"), F.col("sentiment_score"), F.col("sentiment_label")
    return (
        fact_company_sentiment.groupBy("company_id", "day_key")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.avg(score).alias("mean_score"),
            F.sum(rel * score).alias("_ws"),
            F.sum(rel).alias("_w"),
            F.count(F.when(label.isin(*BULLISH_LABELS), 1)).alias("bullish"),
            F.count(F.when(label.isin(*BEARISH_LABELS), 1)).alias("bearish"),
        )
        .select(
            "company_id",
            "day_key",
            "mentions",
            "mean_score",
            C.safe_ratio(F.col("_ws"), F.col("_w")).alias("weighted_score"),
            "bullish",
            "bearish",
        )
    )


def version_attributes(dim_companies: DataFrame, *attrs: str) -> DataFrame:
    """One row per (company_id, effective_date) with the given attributes of that version.

    A company listed in two regions has a version per region; the smallest
    region is taken, as the as-of lookup prefers it.
    """
    w = Window.partitionBy("company_id", "effective_date").orderBy("company_region_name")
    return (
        dim_companies.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("company_id", "effective_date", *attrs)
    )


def current_attributes(dim_companies: DataFrame, *attrs: str) -> DataFrame:
    """One row per company with the given attributes of its current version (smallest region)."""
    w = Window.partitionBy("company_id").orderBy("company_region_name")
    return (
        dim_companies.where("is_current")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("company_id", *attrs)
    )


def sector_sentiment(fact_company_sentiment: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Monthly mention sentiment by the sector of the company version valid on the day."""
    sectors = version_attributes(dim_companies, F.col("company_sic_sector").alias("sector"))
    return (
        fact_company_sentiment.join(sectors, ["company_id", "effective_date"], "left")
        .withColumn("month_start", C.month_start(C.key_to_date("day_key")))
        .groupBy("sector", "month_start")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count_distinct("company_id").alias("companies"),
            F.avg("sentiment_score").alias("mean_score"),
        )
    )


def topic_sentiment_trend(scored_topics: DataFrame) -> DataFrame:
    """Weekly article count and mean sentiment per topic, with the change from its previous week.

    ``scored_topics`` are topic facts with their article's overall ``score``.
    """
    weekly = (
        scored_topics.withColumn("week_start", C.week_start(C.key_to_date("day_key")))
        .groupBy("topic_name", "week_start")
        .agg(F.count(F.lit(1)).alias("articles"), F.avg("score").alias("mean_score"))
    )
    w = Window.partitionBy("topic_name").orderBy("week_start")
    return weekly.withColumn("delta", F.col("mean_score") - F.lag("mean_score").over(w))


def pearson(x: str, y: str, w: Window):
    """Pearson correlation over a window; NULL with fewer than 3 pairs or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    n = F.count(xs).over(w)
    sx, sy = F.stddev_pop(xs).over(w), F.stddev_pop(ys).over(w)
    cov = F.covar_pop(xs, ys).over(w)
    return F.when((n >= 3) & (sx > 0) & (sy > 0), F.try_divide(cov, sx * sy))


def news_price_impact(fact_company_sentiment: DataFrame, prices: DataFrame, h: int = 1) -> DataFrame:
    """Daily relevance-weighted sentiment per company beside the forward return over ``h``
    trading days from the last close on or before that day, and their correlation.

    The as-of step unions sentiment days into the price series and carries the
    last price row forward with ``last(..., ignorenulls)``: one window over the
    company's own rows, no range join.
    """
    sentiment = (
        fact_company_sentiment.groupBy("company_id", "day_key")
        .agg(
            C.safe_ratio(F.sum(F.col("relevance_score") * F.col("sentiment_score")), F.sum("relevance_score")).alias(
                "sentiment"
            ),
            F.count(F.lit(1)).alias("mentions"),
        )
    )
    px = prices.select(
        "company_id",
        "day_key",
        F.col("close_price").cast("double").alias("_close"),
        F.lead(F.col("close_price").cast("double"), h).over(series()).alias("_fwd"),
    )
    combined = px.select(
        "company_id", "day_key", F.lit(0).alias("_kind"), "_close", "_fwd",
        F.lit(None).cast("double").alias("sentiment"), F.lit(None).cast("bigint").alias("mentions"),
    ).unionByName(
        sentiment.select(
            "company_id", "day_key", F.lit(1).alias("_kind"),
            F.lit(None).cast("double").alias("_close"), F.lit(None).cast("double").alias("_fwd"),
            "sentiment", "mentions",
        )
    )
    upto = Window.partitionBy("company_id").orderBy("day_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = combined.withColumn("_pos", F.when(F.col("_kind") == 0, F.struct("_close", "_fwd")))
    carried = carried.withColumn("_last", F.last("_pos", ignorenulls=True).over(upto)).where(F.col("_kind") == 1)
    out = carried.select(
        "company_id",
        "day_key",
        "sentiment",
        "mentions",
        (C.safe_ratio(F.col("_last._fwd"), F.col("_last._close")) - 1).alias("forward_return"),
    )
    return out.withColumn("correlation", pearson("sentiment", "forward_return", Window.partitionBy("company_id")))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (as views) stating each analysis.

MARKET_SENTIMENT_SQL = f"""
SELECT CAST(strftime(news_time_published, '%Y%m%d') AS INTEGER) AS day_key, count(*) AS articles,
       avg(news_overall_sentiment_score) AS mean_score,
       CASE WHEN avg(news_overall_sentiment_score) >= 0.15 THEN 'bullish'
            WHEN avg(news_overall_sentiment_score) <= -0.15 THEN 'bearish' ELSE 'neutral' END AS label,
       count(*) FILTER (WHERE news_overall_sentiment_score >= 0.15) AS bullish_articles,
       count(*) FILTER (WHERE news_overall_sentiment_score <= -0.15) AS bearish_articles,
       count(*) FILTER (WHERE news_overall_sentiment_score > -0.15 AND news_overall_sentiment_score < 0.15) AS neutral_articles
FROM ({DIM_NEWS_SQL}) d
GROUP BY 1
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT news_source AS source, news_overall_sentiment_label AS label, count(*) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY news_source) AS share
FROM ({DIM_NEWS_SQL}) d
GROUP BY 1, 2
"""

TOP_TOPICS_SQL = f"""
WITH m AS (
    SELECT CAST(date_trunc('month', strptime(CAST(t.day_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month_start,
           topic_name, sum(topic_relevance_score) AS total_relevance, count(*) AS articles,
           sum(topic_relevance_score * news_overall_sentiment_score) / nullif(sum(topic_relevance_score), 0) AS weighted_sentiment
    FROM ({FACT_NEWS_TOPIC_SQL}) t JOIN ({DIM_NEWS_SQL}) d USING (news_id)
    GROUP BY 1, 2
)
SELECT month_start,
       CAST(row_number() OVER (PARTITION BY month_start ORDER BY total_relevance DESC, topic_name ASC) AS INTEGER) AS rank,
       topic_name, total_relevance, articles, weighted_sentiment
FROM m QUALIFY rank <= 5
"""

DAILY_COMPANY_SENTIMENT_SQL = f"""
SELECT company_id, day_key, count(*) AS mentions, avg(sentiment_score) AS mean_score,
       sum(relevance_score * sentiment_score) / nullif(sum(relevance_score), 0) AS weighted_score,
       count(*) FILTER (WHERE sentiment_label IN ('Bullish', 'Somewhat-Bullish')) AS bullish,
       count(*) FILTER (WHERE sentiment_label IN ('Bearish', 'Somewhat-Bearish')) AS bearish
FROM ({FACT_COMPANY_SENTIMENT_SQL}) f
GROUP BY 1, 2
"""

SECTOR_SENTIMENT_SQL = f"""
WITH v AS (
    SELECT company_id, effective_date, company_sic_sector AS sector
    FROM ({DIM_COMPANIES_SQL}) d
    QUALIFY row_number() OVER (PARTITION BY company_id, effective_date ORDER BY company_region_name) = 1
)
SELECT sector, CAST(date_trunc('month', strptime(CAST(day_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month_start,
       count(*) AS mentions, count(DISTINCT company_id) AS companies, avg(sentiment_score) AS mean_score
FROM ({FACT_COMPANY_SENTIMENT_SQL}) f LEFT JOIN v USING (company_id, effective_date)
GROUP BY 1, 2
"""

TOPIC_SENTIMENT_TREND_SQL = f"""
WITH w AS (
    SELECT topic_name, CAST(date_trunc('week', strptime(CAST(t.day_key AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start,
           count(*) AS articles, avg(news_overall_sentiment_score) AS mean_score
    FROM ({FACT_NEWS_TOPIC_SQL}) t JOIN ({DIM_NEWS_SQL}) d USING (news_id)
    GROUP BY 1, 2
)
SELECT *, mean_score - lag(mean_score) OVER (PARTITION BY topic_name ORDER BY week_start) AS delta FROM w
"""

NEWS_PRICE_IMPACT_SQL = f"""
WITH s AS (
    SELECT company_id, day_key,
           sum(relevance_score * sentiment_score) / nullif(sum(relevance_score), 0) AS sentiment, count(*) AS mentions
    FROM ({FACT_COMPANY_SENTIMENT_SQL}) f GROUP BY 1, 2
), px AS (
    SELECT company_id, day_key, CAST(close_price AS DOUBLE) AS close,
           CAST(lead(close_price, 1) OVER (PARTITION BY company_id ORDER BY day_key) AS DOUBLE) AS fwd
    FROM ({FACT_STOCK_PRICE_SQL}) p
), r AS (
    SELECT s.company_id, s.day_key, s.sentiment, s.mentions, px.fwd / nullif(px.close, 0) - 1 AS forward_return
    FROM s ASOF LEFT JOIN px ON s.company_id = px.company_id AND s.day_key >= px.day_key
)
SELECT company_id, day_key, sentiment, mentions, forward_return,
       CASE WHEN count(CASE WHEN sentiment IS NOT NULL AND forward_return IS NOT NULL THEN 1 END) OVER c >= 3
             AND stddev_pop(CASE WHEN forward_return IS NOT NULL THEN sentiment END) OVER c > 0
             AND stddev_pop(CASE WHEN sentiment IS NOT NULL THEN forward_return END) OVER c > 0
            THEN covar_pop(CASE WHEN forward_return IS NOT NULL THEN sentiment END,
                           CASE WHEN sentiment IS NOT NULL THEN forward_return END) OVER c
                 / (stddev_pop(CASE WHEN forward_return IS NOT NULL THEN sentiment END) OVER c
                    * stddev_pop(CASE WHEN sentiment IS NOT NULL THEN forward_return END) OVER c)
       END AS correlation
FROM r
WINDOW c AS (PARTITION BY company_id)
"""

APPROX_HEAVY_MENTIONS_SQL = f"""
WITH c AS (
    SELECT CAST(date_trunc('month', strptime(CAST(news_day_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month_start,
           ticker, count(*) AS mentions
    FROM ({MENTIONS_SQL}) m
    WHERE ticker IS NOT NULL AND news_day_key IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_start, ticker, mentions FROM c
QUALIFY mentions >= 0.01 * sum(mentions) OVER (PARTITION BY month_start)
"""
