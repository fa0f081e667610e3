"""The daily company mart that dashboards read, built from the star schema by its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def company_day_mart(spark: SparkSession, database: str) -> DataFrame:
    """One row per company and day with a price or a mention.

    Has the weekday, close, volume, number of mentions, their mean sentiment and the topic that most of
    the mentioning articles carry (of equally frequent ones the first by name).
    """

    def table(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    day = ["company_id", "day_key"]
    companies = table("dim_companies").select("company_key", "company_id")
    prices = table("fact_stock_price").select("company_key", "day_key", "close_price", "volume")
    prices = prices.join(companies, "company_key").drop("company_key")
    mentions = table("fact_company_sentiment").select("company_key", "news_key", "day_key", "sentiment_score")
    mentions = mentions.join(companies, "company_key")
    tone = mentions.groupBy(*day).agg(F.count("*").alias("mentions"), F.avg("sentiment_score").alias("mean_sentiment"))
    carried = mentions.join(table("fact_news_topic").select("news_key", "topic_name"), "news_key")
    topics = carried.groupBy(*day, "topic_name").agg(F.count("*").alias("articles"))
    top = topics.groupBy(*day).agg(F.min_by("topic_name", F.struct(-F.col("articles"), "topic_name")).alias("top_topic"))
    return (
        prices.join(tone, day, "full")
        .join(top, day, "left")
        .join(table("dim_date").select("day_key", "day_name"), "day_key", "left")
        .select(
            *day, "day_name", "close_price", "volume", F.coalesce("mentions", F.lit(0)).alias("mentions"), "mean_sentiment", "top_topic"
        )
    )
