"""Jobs: each reads the raw tables under ``root`` and returns one result DataFrame.

Every job takes ``(spark, root)`` and builds a single lazy plan, so Spark
prunes columns down to the Parquet scans and runs the whole query as one
job graph.  Jobs whose purpose includes writing (staging, landing,
archiving, quality splits) write to a fresh folder under the session's shared
work folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.analytics import approx as AX
from marketmart.analytics import companies as AC
from marketmart.analytics import graph as AG
from marketmart.analytics import models as AM
from marketmart.analytics import news as AN
from marketmart.analytics import prices as AP
from marketmart.analytics import mart
from marketmart.operators import quality as Q
from marketmart.operators import staging as S
from marketmart.plans import warehouse
from marketmart.plans.inputs import Warehouse
from marketmart.session import new_run_folder, stored
from marketmart.sources import responses as R
from marketmart.sources.catalog import publish_star_schema

# --------------------------------------------------------------------------- staging


def write_by(df: DataFrame, path: str, *cols: str) -> None:
    """Write ``df`` partitioned by ``cols``.

    The ``rebalance`` hint clusters rows by those columns, so a partition folder
    gets few files instead of one per input task, while adaptive execution
    still splits a partition value that holds a large share of the rows (a
    backfilled day) over several tasks and merges small ones.
    """
    df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)


def stage_companies(spark: SparkSession, root: str) -> DataFrame:
    """Monthly company staging, written partitioned by year and month; counts rows dropped
    for an exchange no region lists."""
    w = Warehouse(spark, root)
    staged, dropped = S.stage_companies_with_drops(w.raw("company_listings"), w.raw("market_status"))
    out = new_run_folder(spark, "staged_companies")
    staged = staged.checkpoint()
    write_by(staged.withColumn("year", F.year("snapshot_date")).withColumn("month", F.month("snapshot_date")), f"{out}/companies", "year", "month")
    dropped.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("dropped_no_region")).write.mode("overwrite").parquet(
        f"{out}/dropped"
    )
    return staged


def stage_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bar staging, written partitioned by batch date.

    The staged rows are checkpointed once (cutting the lineage to the raw
    scan) and both the partitioned write and the returned table read that copy.
    """
    w = Warehouse(spark, root)
    out = new_run_folder(spark, "staged_bars")
    staged = w.staged_bars.checkpoint()
    write_by(staged, out, "batch_date")
    return staged


def stage_news(spark: SparkSession, root: str) -> DataFrame:
    """News staging: articles, mentions and topics written from one read of the feed.

    The deduplicated articles (with their nested lists) are stored once,
    and all three outputs are projected from that copy.
    """
    w = Warehouse(spark, root)
    out = new_run_folder(spark, "staged_news")
    winners = stored(w.article_winners, "article_winners")
    articles = S.project_news(winners)
    write_by(articles, f"{out}/articles", "batch_date")
    S.explode_mentions(winners).write.mode("overwrite").parquet(f"{out}/mentions")
    S.explode_topics(winners).write.mode("overwrite").parquet(f"{out}/topics")
    return articles


def explode_mentions(spark: SparkSession, root: str) -> DataFrame:
    """One row per article and mentioned ticker with parsed scores."""
    return Warehouse(spark, root).mentions


def explode_topics(spark: SparkSession, root: str) -> DataFrame:
    """One row per article and topic with parsed relevance."""
    return Warehouse(spark, root).topics


def attach_region(spark: SparkSession, root: str) -> DataFrame:
    """Normalised exchanges paired with the regions listing them, per market snapshot."""
    w = Warehouse(spark, root)
    return S.attach_region(w.raw("company_listings"), w.raw("market_status"))


def combine_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exchanges each company contributes to a snapshot."""
    return R.combine_extracts(Warehouse(spark, root).raw("company_listings"))


# --------------------------------------------------------------------------- sources


def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored response bodies to one row per feed record."""
    return R.unwrap_responses(Warehouse(spark, root).raw("api_responses"))


def land_feed_batch(spark: SparkSession, root: str, feed: str = "bars") -> DataFrame:
    """Land one feed's records for every request date as typed Parquet batches and read them back."""
    responses = Warehouse(spark, root).raw("api_responses")
    out = new_run_folder(spark, f"landed_{feed}")
    R.land_feed(responses, feed, out)
    return R.serialise_records(R.read_landed(spark, out, feed), feed)


def archive_json(spark: SparkSession, root: str) -> DataFrame:
    """Archive bar records as JSON lines under year=/month= of their request date and read them back."""
    unwrapped = R.unwrap_responses(Warehouse(spark, root).raw("api_responses"))
    bars = unwrapped.where(F.col("feed") == "bars").select("response_id", "position", "record", "request_date")
    out = new_run_folder(spark, "archive_bars")
    R.archive_json(bars, out)
    return R.read_archive(spark, out).select("year", "month", "response_id", "position", "record")


# --------------------------------------------------------------------------- warehouse tables


def _load_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return warehouse.load_table(spark, warehouse.raw_tables(spark, root), new_run_folder(spark, "warehouse"), table)


def build_dim_companies(spark: SparkSession, root: str) -> DataFrame:
    """Load the type-2 company history of every staged month; rows breaking NOT NULL are set aside."""
    return _load_table(spark, root, "dim_companies")


def build_dim_news(spark: SparkSession, root: str) -> DataFrame:
    """Load the insert-only news dimension; articles without a publish day are set aside."""
    return _load_table(spark, root, "dim_news")


def build_fact_stock_price(spark: SparkSession, root: str) -> DataFrame:
    """Load daily price facts, keyed by the company version valid on the day; overflowing values are set aside."""
    return _load_table(spark, root, "fact_stock_price")


def build_fact_company_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Load per-company sentiment facts from article mentions; mentions lacking a value are set aside."""
    return _load_table(spark, root, "fact_company_sentiment")


def build_fact_news_topic(spark: SparkSession, root: str) -> DataFrame:
    """Load topic facts, one row per article and topic; incomplete ones are set aside."""
    return _load_table(spark, root, "fact_news_topic")


def restate_company_facts(spark: SparkSession, root: str) -> DataFrame:
    """Apply company snapshots month by month to a loaded warehouse; what each corrected, by company month."""
    return warehouse.restate_company_facts(spark, warehouse.raw_tables(spark, root), new_run_folder(spark, "warehouse"))


def company_day_mart(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, publish it as catalog tables and build the daily company mart from them."""
    folder = new_run_folder(spark, "warehouse")
    warehouse.refresh_warehouse(spark, root, folder)
    database = "mart_" + folder[-12:]
    publish_star_schema(warehouse.WarehouseStore(spark, folder), database)
    return mart.company_day_mart(spark, database)


def company_as_of(spark: SparkSession, root: str) -> DataFrame:
    """For each staged bar, the company version valid on its day."""
    from marketmart.operators.facts import lookup_as_of

    w = Warehouse(spark, root)
    return lookup_as_of(w.staged_bars, w.company_versions, unique=True).select(
        "ticker",
        "day_key",
        "company_id",
        "effective_date",
        "company_name",
        "company_exchange_name",
        "company_region_name",
        "company_is_delisted",
    )


# --------------------------------------------------------------------------- quality


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split staged bars into loadable rows and rejects; both are written, rejects returned."""
    accepted, rejected = Q.check_rows(Warehouse(spark, root).staged_bars)
    out = new_run_folder(spark, "checked_bars")
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate business keys of the raw bars, articles and listings."""
    w = Warehouse(spark, root)
    return Q.check_unique(w.raw("daily_bars"), w.raw("news_articles"), w.raw("company_listings"))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Orphan tickers of bars, mentions and holdings."""
    w = Warehouse(spark, root)
    return Q.check_references(w.staged_bars, w.mentions, w.raw("portfolio_holdings"), w.raw("company_listings"))


def check_bar_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Staged bars whose prices contradict each other."""
    return Q.check_bar_consistency(Warehouse(spark, root).staged_bars)


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the monthly company load."""
    w = Warehouse(spark, root)
    return Q.load_metrics(
        w.raw("company_listings"), S.stage_companies_with_drops(w.raw("company_listings"), w.raw("market_status"))
    )


def news_slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Articles per half-day fetch slot and whether the slot hit the fetch limit."""
    return Q.news_slot_coverage(Warehouse(spark, root).staged_news)


def reconcile_loads(spark: SparkSession, root: str) -> DataFrame:
    """What became of every delivered bar, article and mention, per feed and delivery day."""
    w = Warehouse(spark, root)
    return Q.reconcile_loads(w.raw("daily_bars"), w.staged_bars, w.raw("news_articles"), w.article_winners, w.company_versions)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How late bar and news rows arrive per delivery day."""
    w = Warehouse(spark, root)
    return Q.late_arrivals(w.raw("daily_bars"), w.raw("news_articles"))


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays, trading days and silent weekdays per month."""
    return Q.calendar_coverage(Warehouse(spark, root).raw("daily_bars"))


def duplicate_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles delivered more than once."""
    return Q.duplicate_articles(Warehouse(spark, root).raw("news_articles"))


def company_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which tracked attributes changed with each company version."""
    return Q.company_change_log(Warehouse(spark, root).company_versions)


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days on which a listed company inside its trading span had no bar."""
    w = Warehouse(spark, root)
    return Q.bar_gaps(w.fact_stock_price, w.staged_bars, w.company_versions)


# --------------------------------------------------------------------------- price analyses


def monthly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Monthly OHLC, volume and VWAP per company."""
    return AP.resample_ohlc(Warehouse(spark, root).fact_stock_price, "month")


def weekly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Monday-based) OHLC, volume and VWAP per company."""
    return AP.resample_ohlc(Warehouse(spark, root).fact_stock_price, "week")


def quarterly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly OHLC, volume and VWAP per company."""
    return AP.resample_ohlc(Warehouse(spark, root).fact_stock_price, "quarter")


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily return and up/down/sideways label per company."""
    return AP.price_trend(Warehouse(spark, root).fact_stock_price)


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving average, Bollinger bands and RSI per company and day."""
    return AP.technical_indicators(Warehouse(spark, root).fact_stock_price)


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares next-close forecast per company and day."""
    return AP.trend_forecast(Warehouse(spark, root).fact_stock_price)


def price_volume_signals(spark: SparkSession, root: str) -> DataFrame:
    """On-balance volume and volume spikes per company and day."""
    return AP.price_volume_signals(Warehouse(spark, root).fact_stock_price)


def daily_top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Top gainers and losers per trading day."""
    return AP.daily_top_movers(Warehouse(spark, root).fact_stock_price)


def company_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Maximum drawdown per company with peak and trough days."""
    return AP.company_drawdown(Warehouse(spark, root).fact_stock_price)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualised rolling volatility of daily log returns."""
    return AP.rolling_volatility(Warehouse(spark, root).fact_stock_price)


# --------------------------------------------------------------------------- news analyses


def market_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily market mood from article sentiment."""
    return AN.market_sentiment(Warehouse(spark, root).news_rows)


def top_topics(spark: SparkSession, root: str) -> DataFrame:
    """Top topics per month with relevance-weighted sentiment."""
    return AN.top_topics(Warehouse(spark, root).scored_topics)


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Articles by source and sentiment label."""
    return AN.sentiment_distribution(Warehouse(spark, root).news_rows)


def daily_company_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and sentiment per company and day."""
    return AN.daily_company_sentiment(Warehouse(spark, root).fact_company_sentiment)


def sector_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mention sentiment by sector."""
    w = Warehouse(spark, root)
    return AN.sector_sentiment(w.fact_company_sentiment, w.company_versions)


def topic_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly articles and sentiment per topic with week-over-week change."""
    return AN.topic_sentiment_trend(Warehouse(spark, root).scored_topics)


def news_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """Daily company sentiment beside the forward return and their correlation."""
    w = Warehouse(spark, root)
    return AN.news_price_impact(w.fact_company_sentiment, w.fact_stock_price)


# --------------------------------------------------------------------------- company analyses


def exchange_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current companies by region, exchange and sector with subtotals."""
    return AC.exchange_region_summary(Warehouse(spark, root).company_versions)


def delisted_activity(spark: SparkSession, root: str) -> DataFrame:
    """Bars and mentions of companies after they were delisted."""
    w = Warehouse(spark, root)
    return AC.delisted_activity(w.company_versions, w.fact_stock_price, w.fact_company_sentiment)


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns and volume by sector and industry with subtotals."""
    w = Warehouse(spark, root)
    return AC.sector_performance(AP.resample_ohlc(w.fact_stock_price, "month"), w.company_versions)


def portfolio_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily value, return and drawdown of each model portfolio."""
    w = Warehouse(spark, root)
    return AC.portfolio_performance(w.raw("portfolio_holdings"), w.staged_bars)


def portfolio_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gain, weight and contribution of each sector in each portfolio."""
    w = Warehouse(spark, root)
    return AC.portfolio_attribution(w.raw("portfolio_holdings"), w.staged_bars, w.company_versions)


def sector_peer_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Return correlation of company pairs within each sector."""
    w = Warehouse(spark, root)
    return AC.sector_peer_correlation(w.fact_stock_price, w.company_versions)


# --------------------------------------------------------------------------- approximate aggregates


def approx_distinct_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tickers mentioned per month."""
    return AX.approx_distinct_mentions(Warehouse(spark, root).mentions)


def approx_daily_article_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct articles per publish day over all raw rows."""
    return AX.approx_daily_article_count(Warehouse(spark, root).raw("news_articles"))


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile close per company."""
    return AX.approx_close_quantiles(Warehouse(spark, root).fact_stock_price)


def approx_heavy_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with at least one percent of a month's mentions."""
    return AX.approx_heavy_mentions(Warehouse(spark, root).mentions)


# --------------------------------------------------------------------------- co-mention graph


def comention_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of tickers mentioned together in at least three articles."""
    return AG.comention_components(Warehouse(spark, root).article_winners)


def ticker_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of tickers on the weighted co-mention graph."""
    return AG.ticker_rank(Warehouse(spark, root).article_winners)


# --------------------------------------------------------------------------- models


def sentiment_label_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of each article's sentiment label from its text."""
    return AM.sentiment_label_model(Warehouse(spark, root).staged_news)


def next_day_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of whether each company's next close rises."""
    w = Warehouse(spark, root)
    return AM.next_day_direction_model(w.fact_stock_price, w.fact_company_sentiment)


def topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means clusters of articles by topic relevance with their leading topics."""
    return AM.topic_clusters(Warehouse(spark, root).fact_news_topic)


# --------------------------------------------------------------------------- whole load


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load all six warehouse tables into a fresh warehouse folder and report their row counts."""
    return warehouse.refresh_warehouse(spark, root, new_run_folder(spark, "warehouse"))


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension from the start of the feeds' span: 1,095 days of attributes.

    The start is the first day of the earliest price batch's year, so the
    calendar follows the data it serves.
    """
    first = Warehouse(spark, root).raw("daily_bars").agg(F.min("batch_date")).first()[0]
    start = f"{first.year}-01-01" if first is not None else "2024-01-01"
    return S.build_calendar(spark, start)


def yearly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Yearly OHLC, volume and VWAP per company (the quarterly results rolled up)."""
    return AP.resample_ohlc(Warehouse(spark, root).fact_stock_price, "year")


def ticker_history(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's holders over time, from the company history."""
    return AC.ticker_history(Warehouse(spark, root).company_versions)
