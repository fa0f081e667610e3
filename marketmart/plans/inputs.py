"""The warehouse as lazily built DataFrames over one folder of raw tables.

``Warehouse(spark, root)`` exposes every staged table, dimension and fact as
a property.  Nothing runs until a job acts on a result; properties are built
once per object, so a job that needs several facts shares their plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators import dimensions as D
from marketmart.operators import facts as FX
from marketmart.operators import staging as S
from marketmart.tables import read_table

# Start of the calendar dimension loaded by the warehouse refresh.
DEFAULT_CALENDAR_START = "2024-01-01"


class Warehouse:
    """Staged tables, dimensions and facts derived from the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # ---------------------------------------------------------------- companies
    @cached_property
    def staged_companies(self) -> DataFrame:
        return S.stage_companies(self.raw("company_listings"), self.raw("market_status"))

    @cached_property
    def dim_companies(self) -> DataFrame:
        """The company dimension with surrogate keys."""
        return D.build_dim_companies(self.staged_companies)

    @cached_property
    def company_versions(self) -> DataFrame:
        """The same history without keys: lookups and analyses use this, so no key is built."""
        return D.company_versions(self.staged_companies)

    # ---------------------------------------------------------------- bars
    @cached_property
    def staged_bars(self) -> DataFrame:
        return S.stage_bars(self.raw("daily_bars"))

    @cached_property
    def fact_stock_price(self) -> DataFrame:
        return FX.build_fact_stock_price(self.staged_bars, self.company_versions)

    # ---------------------------------------------------------------- news
    @cached_property
    def article_winners(self) -> DataFrame:
        return S.article_winners(self.raw("news_articles"))

    @cached_property
    def staged_news(self) -> DataFrame:
        return S.project_news(self.article_winners)

    @cached_property
    def mentions(self) -> DataFrame:
        return S.explode_mentions(self.article_winners)

    @cached_property
    def topics(self) -> DataFrame:
        return S.explode_topics(self.article_winners)

    @cached_property
    def dim_news(self) -> DataFrame:
        """The news dimension with surrogate keys."""
        return D.build_dim_news(self.staged_news)

    @cached_property
    def news_rows(self) -> DataFrame:
        """The news dimension's rows for analyses: without keys, and not to be used for its authors."""
        return D.loaded_news(S.project_news(S.article_winners(self.raw("news_articles"), nested=False))).drop("news_authors")

    # Mentions and topics come from the same staged articles as the news
    # dimension, so the facts need no membership join against it.
    @cached_property
    def fact_company_sentiment(self) -> DataFrame:
        return FX.build_fact_company_sentiment(self.mentions, None, self.company_versions)

    @cached_property
    def fact_news_topic(self) -> DataFrame:
        return FX.build_fact_news_topic(self.topics, None)

    @cached_property
    def scored_topics(self) -> DataFrame:
        """Topic facts with their article's overall ``score``, from one deduplication of the articles."""
        winners = S.article_winners(self.raw("news_articles"), one_read=True).withColumn("score", F.col("overall_sentiment_score"))
        return FX.build_fact_news_topic(S.explode_topics(winners, "score"), None, "score")

    # ---------------------------------------------------------------- calendar
    def dim_date(self, start: str = DEFAULT_CALENDAR_START) -> DataFrame:
        return S.build_calendar(self.spark, start)
