"""Staging: raw feeds to cleaned, typed, one-row-per-key batches.

* ``stage_companies``  monthly company rows with a normalised exchange and the market region
* ``stage_bars``       one bar per ticker and New York trading day
* ``stage_news``       one article per content id, with its mentions and topics
* ``build_calendar``   the calendar dimension

Each function takes and returns DataFrames; reading and writing stay at the
edges (see ``marketmart.plans``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions import columns as C
from marketmart.operators.common import keep_first, keep_first_of_rare_repeats

# Listing fields kept by staging, as (feed field, staged column).
COMPANY_FIELDS = [
    ("id", "company_id"),
    ("name", "company_name"),
    ("ticker", "company_ticker"),
    ("isDelisted", "company_is_delisted"),
    ("category", "company_category"),
    ("currency", "company_currency"),
    ("location", "company_location"),
    ("exchange", "company_exchange_name"),
    ("industry", "company_industry_name"),
    ("sicIndustry", "company_sic_industry"),
    ("sicSector", "company_sic_sector"),
]

STAGED_COMPANY_COLUMNS = [
    "snapshot_date",
    "company_id",
    "company_name",
    "company_ticker",
    "company_is_delisted",
    "company_category",
    "company_currency",
    "company_location",
    "company_exchange_name",
    "company_region_name",
    "company_industry_name",
    "company_sic_industry",
    "company_sic_sector",
]

STAGED_BAR_COLUMNS = [
    "ticker",
    "day_key",
    "bar_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "vwap",
    "num_transaction",
    "is_otc",
    "batch_date",
]

STAGED_NEWS_COLUMNS = [
    "news_id",
    "news_title",
    "news_url",
    "news_time_published",
    "news_authors",
    "news_summary",
    "news_source",
    "news_overall_sentiment_score",
    "news_overall_sentiment_label",
    "news_day_key",
    "batch_date",
]


# --------------------------------------------------------------------------- companies


def latest_snapshot_per_month(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the latest snapshot in each calendar month.

    The month table has one row per month, so it is broadcast for a semi join
    and the snapshot rows never shuffle.
    """
    latest = df.groupBy(F.trunc(date_col, "month").alias("_month")).agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest.select(date_col)), date_col, "left_semi")


def read_month(df: DataFrame, year: int, month: int, latest_only: bool = True, date_col: str = "snapshot_date") -> DataFrame:
    """The snapshots of one calendar month; with ``latest_only`` just its latest snapshot."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    rows = df.where((F.col(date_col) >= start) & (F.col(date_col) < F.add_months(start, 1)))
    return latest_snapshot_per_month(rows, date_col) if latest_only else rows


def market_exchanges(markets: DataFrame, latest_only: bool = True) -> DataFrame:
    """One row per market snapshot, region and listed exchange (each exchange once)."""
    if latest_only:
        markets = latest_snapshot_per_month(markets)
    return (
        markets.select(
            "snapshot_date",
            "region",
            F.explode(F.array_distinct(C.split_list("primary_exchanges"))).alias("exchange"),
        )
        .distinct()
    )


def normalized_listings(listings: DataFrame, latest_only: bool = True) -> DataFrame:
    """Listing rows of each month's latest snapshot, one per id and snapshot, exchange normalised.

    Exact repeats are collapsed with a partial aggregation first, so a company
    copied many times never reaches one task as a large group; among the
    remaining rows of an id, the smallest (name, ticker, location) wins, NULLs
    first.
    """
    if latest_only:
        listings = latest_snapshot_per_month(listings)
    projected = listings.select(
        "snapshot_date", *[F.col(src) for src, _ in COMPANY_FIELDS]
    ).dropDuplicates()
    order = [F.col(c).asc_nulls_first() for c in ("name", "ticker", "location")] + [
        F.col(src).asc_nulls_first() for src, _ in COMPANY_FIELDS if src not in ("id", "name", "ticker", "location")
    ]
    winners = keep_first(projected, ["snapshot_date", "id"], order)
    return winners.select(
        "snapshot_date",
        *[F.col(src).alias(dst) for src, dst in COMPANY_FIELDS if src != "exchange"],
        C.normalize_exchange("exchange").alias("company_exchange_name"),
    )


def _join_regions(companies: DataFrame, exchanges: DataFrame, how: str) -> DataFrame:
    regions = exchanges.select(
        F.trunc("snapshot_date", "month").alias("_month"),
        F.col("exchange").alias("company_exchange_name"),
        F.col("region").alias("company_region_name"),
    )
    # Markets are a fixed-size feed (about 16 rows per snapshot): safe to broadcast.
    return companies.withColumn("_month", F.trunc("snapshot_date", "month")).join(
        F.broadcast(regions), ["_month", "company_exchange_name"], how
    )


def stage_companies_with_drops(
    listings: DataFrame, markets: DataFrame, latest_only: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Staged companies and the listing rows dropped because no region lists their exchange."""
    companies = normalized_listings(listings, latest_only)
    exchanges = market_exchanges(markets, latest_only)
    staged = _join_regions(companies, exchanges, "inner").select(*STAGED_COMPANY_COLUMNS)
    dropped = _join_regions(companies, exchanges, "left_anti").drop("_month")
    return staged, dropped


def stage_companies(listings: DataFrame, markets: DataFrame, latest_only: bool = True) -> DataFrame:
    """Monthly company staging: one row per company id, month and region.

    ``latest_only=False`` reads every snapshot of a month together, which
    repeats a company once per market snapshot of that month.
    """
    return stage_companies_with_drops(listings, markets, latest_only)[0]


def attach_region(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Each normalised exchange seen in the listings paired with the regions listing it, per market snapshot."""
    seen = listings.select(C.normalize_exchange("exchange").alias("exchange")).distinct()
    exchanges = market_exchanges(markets, latest_only=False)
    # Normalisation leaves at most three exchange names: broadcast is bounded.
    return (
        exchanges.join(F.broadcast(seen), "exchange", "inner")
        .select("snapshot_date", "exchange", "region")
        .distinct()
    )


# --------------------------------------------------------------------------- bars


def project_bars(raw: DataFrame, tz: str = C.MARKET_TIME_ZONE, shift_days: int = 0) -> DataFrame:
    """Name the bar feed's fields and derive the trading day key and bar time."""
    return raw.select(
        F.col("ticker"),
        C.epoch_day_key("t", tz, shift_days).alias("day_key"),
        F.timestamp_millis("t").alias("bar_time"),
        F.col("o").alias("open_price"),
        F.col("h").alias("high_price"),
        F.col("l").alias("low_price"),
        F.col("c").alias("close_price"),
        F.col("v").alias("volume"),
        F.col("vw").alias("vwap"),
        F.col("n").alias("num_transaction"),
        F.col("otc").alias("is_otc"),
        F.col("batch_date"),
    )


def stage_bars(raw: DataFrame, tz: str = C.MARKET_TIME_ZONE, shift_days: int = 0) -> DataFrame:
    """One bar per ticker and trading day: the latest batch wins, then the greatest close,
    then the greatest volume (NULL lowest); exact repeats collapse.

    The result depends only on the set of rows, never on the order batches
    arrived in.
    """
    bars = project_bars(raw, tz, shift_days)
    order = [
        F.col("batch_date").desc(),
        F.col("close_price").desc(),
        F.col("volume").desc_nulls_last(),
        F.col("bar_time").desc(),
        F.col("open_price").desc(),
        F.col("high_price").desc(),
        F.col("low_price").desc(),
        F.col("vwap").desc_nulls_last(),
        F.col("num_transaction").desc_nulls_last(),
        F.col("is_otc").desc_nulls_last(),
    ]
    return keep_first(bars, ["ticker", "day_key"], order).select(*STAGED_BAR_COLUMNS)


# --------------------------------------------------------------------------- news


def identify_articles(raw: DataFrame) -> DataFrame:
    """Raw articles with their content id and publish day key; nothing dropped."""
    return raw.withColumn("news_id", C.article_id()).withColumn("news_day_key", C.publish_day_key("time_published"))


NESTED_ARTICLE_COLUMNS = ["authors", "topics", "ticker_sentiment"]


def article_winners(raw: DataFrame, nested: bool = True, one_read: bool = False) -> DataFrame:
    """One raw article row per content id, nested lists kept.

    The earliest batch wins, then the lowest overall score, then the smallest
    (title, url, summary, source) with NULLs last.  Callers that use none of the
    nested lists pass ``nested=False``: the lists then take no part in the order, so
    neither the scan nor the shuffle carries them, and all other columns stay the same.

    Few articles arrive twice, so only those are shuffled, which takes more than one read of ``raw``.  With
    ``one_read`` all are.
    """
    # The nested lists end the order only to break ties between copies that agree
    # on every scalar column, so the same input always keeps the same article.
    order = [
        F.col("batch_date").asc_nulls_last(),
        F.col("overall_sentiment_score").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("url").asc_nulls_last(),
        F.col("summary").asc_nulls_last(),
        F.col("source").asc_nulls_last(),
        F.col("overall_sentiment_label").asc_nulls_last(),
        F.col("source_domain").asc_nulls_last(),
        F.col("category_within_source").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in NESTED_ARTICLE_COLUMNS if nested],
    ]
    if one_read:
        return keep_first(identify_articles(raw), ["news_id"], order)
    return keep_first_of_rare_repeats(identify_articles(raw), "news_id", order)


def project_news(winners: DataFrame) -> DataFrame:
    """The staged article columns of ``article_winners`` rows."""
    return winners.select(
        "news_id",
        F.col("title").alias("news_title"),
        F.col("url").alias("news_url"),
        F.col("time_published").alias("news_time_published"),
        C.join_authors("authors").alias("news_authors"),
        F.col("summary").alias("news_summary"),
        F.col("source").alias("news_source"),
        F.col("overall_sentiment_score").alias("news_overall_sentiment_score"),
        F.col("overall_sentiment_label").alias("news_overall_sentiment_label"),
        "news_day_key",
        "batch_date",
    )


def stage_news(raw: DataFrame) -> DataFrame:
    """News staging: one row per content id with flattened authors and publish day."""
    return project_news(article_winners(raw))


def explode_mentions(winners: DataFrame, *carried: str) -> DataFrame:
    """One row per article and ticker entry of ``article_winners`` rows, scores parsed, with columns ``carried`` along."""
    exploded = winners.select(
        "news_id", "news_day_key", *carried, F.posexplode("ticker_sentiment").alias("position", "m")
    ).where(F.col("m").isNotNull())
    return exploded.select(
        "news_id",
        "news_day_key",
        F.col("position").cast("int").alias("position"),
        F.col("m.ticker").alias("ticker"),
        C.parse_number("m.relevance_score").alias("relevance_score"),
        C.parse_number("m.ticker_sentiment_score").alias("sentiment_score"),
        F.col("m.ticker_sentiment_label").alias("sentiment_label"),
        *carried,
    )


def explode_topics(winners: DataFrame, *carried: str) -> DataFrame:
    """One row per article and topic entry of ``article_winners`` rows, relevance parsed.

    ``carried`` names columns of the article to have beside its topics.
    """
    exploded = winners.select(
        "news_id", "news_day_key", *carried, F.posexplode("topics").alias("position", "t")
    ).where(F.col("t").isNotNull())
    return exploded.select(
        "news_id",
        "news_day_key",
        F.col("position").cast("int").alias("position"),
        F.col("t.topic").alias("topic_name"),
        C.parse_number("t.relevance_score").alias("topic_relevance_score"),
        *carried,
    )


# --------------------------------------------------------------------------- calendar

CALENDAR_COLUMNS = [
    "day_key",
    "full_date",
    "day",
    "month",
    "year",
    "quarter",
    "week_of_year",
    "day_of_week",
    "day_name",
]

# "Three years" of calendar counted as 1,095 days (one short across a leap day).
DEFAULT_CALENDAR_DAYS = 1095


def date_spine(spark: SparkSession, start: str, days: int = DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """One row per consecutive date from ``start`` (a 'yyyy-MM-dd' string)."""
    return spark.range(days).select(F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int")).alias("full_date"))


def build_calendar(spark: SparkSession, start: str, days: int = DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """The calendar dimension: day key, date and its attributes."""
    spine = date_spine(spark, start, days)
    return spine.select(C.date_to_key("full_date").alias("day_key"), "full_date", *C.calendar_attributes("full_date"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (views named after them) that state
# what each staging step returns; tests compare the Spark results with them.

STAGED_BARS_SQL = """
SELECT ticker, day_key, bar_time, open_price, high_price, low_price, close_price,
       volume, vwap, num_transaction, is_otc, batch_date
FROM (
    SELECT ticker,
           CAST(strftime(timezone('America/New_York', make_timestamp(t * 1000)::TIMESTAMPTZ), '%Y%m%d') AS INTEGER) AS day_key,
           make_timestamp(t * 1000)::TIMESTAMPTZ AS bar_time,
           o AS open_price, h AS high_price, l AS low_price, c AS close_price,
           v AS volume, vw AS vwap, n AS num_transaction, otc AS is_otc, batch_date,
           t
    FROM daily_bars
) b
QUALIFY row_number() OVER (
    PARTITION BY ticker, day_key
    ORDER BY batch_date DESC, close_price DESC, volume DESC NULLS LAST, t DESC, open_price DESC,
             high_price DESC, low_price DESC, vwap DESC NULLS LAST, num_transaction DESC NULLS LAST,
             is_otc DESC NULLS LAST
) = 1
"""

STAGED_COMPANIES_SQL = """
WITH months AS (
    SELECT date_trunc('month', snapshot_date) AS m, max(snapshot_date) AS snapshot_date
    FROM company_listings GROUP BY 1
), market_months AS (
    SELECT date_trunc('month', snapshot_date) AS m, max(snapshot_date) AS snapshot_date
    FROM market_status GROUP BY 1
), listings AS (
    SELECT DISTINCT l.snapshot_date, id, name, ticker, isDelisted, category, currency, location,
           exchange, industry, sicIndustry, sicSector
    FROM company_listings l JOIN months USING (snapshot_date)
), winners AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, id
        ORDER BY name ASC NULLS FIRST, ticker ASC NULLS FIRST, location ASC NULLS FIRST,
                 isDelisted ASC NULLS FIRST, category ASC NULLS FIRST, currency ASC NULLS FIRST,
                 exchange ASC NULLS FIRST, industry ASC NULLS FIRST, sicIndustry ASC NULLS FIRST,
                 sicSector ASC NULLS FIRST
    ) = 1
), exchanges AS (
    SELECT DISTINCT date_trunc('month', s.snapshot_date) AS m, region, trim(e) AS exchange
    FROM (SELECT s.snapshot_date, region, unnest(string_split(primary_exchanges, ',')) AS e
          FROM market_status s JOIN market_months USING (snapshot_date)) s
    WHERE trim(e) <> ''
)
SELECT w.snapshot_date, id AS company_id, name AS company_name, ticker AS company_ticker,
       isDelisted AS company_is_delisted, category AS company_category, currency AS company_currency,
       location AS company_location, x.exchange AS company_exchange_name, x.region AS company_region_name,
       industry AS company_industry_name, sicIndustry AS company_sic_industry, sicSector AS company_sic_sector
FROM (
    SELECT *, CASE WHEN exchange LIKE 'NYSE%' THEN 'NYSE' WHEN exchange LIKE 'NASDAQ%' THEN 'NASDAQ' ELSE 'OTHER' END AS norm
    FROM winners
) w
JOIN exchanges x ON x.m = date_trunc('month', w.snapshot_date) AND x.exchange = w.norm
"""

ATTACH_REGION_SQL = """
WITH seen AS (
    SELECT DISTINCT CASE WHEN exchange LIKE 'NYSE%' THEN 'NYSE' WHEN exchange LIKE 'NASDAQ%' THEN 'NASDAQ'
                         ELSE 'OTHER' END AS exchange
    FROM company_listings
)
SELECT DISTINCT snapshot_date, trim(e) AS exchange, region
FROM (SELECT snapshot_date, region, unnest(string_split(primary_exchanges, ',')) AS e FROM market_status)
WHERE trim(e) IN (SELECT exchange FROM seen)
"""

ARTICLE_WINNERS_SQL = """
SELECT *
FROM (
    SELECT *,
           sha256(concat_ws('||', time_published, title, url, summary)) AS news_id,
           CASE WHEN regexp_full_match(substr(time_published, 1, 8), '[0-9]{8}')
                THEN CAST(strftime(try_strptime(substr(time_published, 1, 8), '%Y%m%d'), '%Y%m%d') AS INTEGER)
           END AS news_day_key
    FROM news_articles
) a
QUALIFY row_number() OVER (
    PARTITION BY news_id
    ORDER BY batch_date ASC NULLS LAST, overall_sentiment_score ASC NULLS LAST, title ASC NULLS LAST,
             url ASC NULLS LAST, summary ASC NULLS LAST, source ASC NULLS LAST,
             overall_sentiment_label ASC NULLS LAST, source_domain ASC NULLS LAST,
             category_within_source ASC NULLS LAST, authors ASC NULLS LAST, topics ASC NULLS LAST,
             ticker_sentiment ASC NULLS LAST
) = 1
"""

STAGED_NEWS_SQL = f"""
SELECT news_id, title AS news_title, url AS news_url, time_published AS news_time_published,
       coalesce(array_to_string(list_filter(authors, lambda x: x IS NOT NULL), ', '), '') AS news_authors,
       summary AS news_summary, source AS news_source,
       overall_sentiment_score AS news_overall_sentiment_score,
       overall_sentiment_label AS news_overall_sentiment_label, news_day_key, batch_date
FROM ({ARTICLE_WINNERS_SQL}) w
"""

MENTIONS_SQL = f"""
SELECT news_id, news_day_key, CAST(pos - 1 AS INTEGER) AS position, m.ticker AS ticker,
       TRY_CAST(trim(m.relevance_score) AS DOUBLE) AS relevance_score,
       TRY_CAST(trim(m.ticker_sentiment_score) AS DOUBLE) AS sentiment_score,
       m.ticker_sentiment_label AS sentiment_label
FROM (
    SELECT news_id, news_day_key, unnest(ticker_sentiment) AS m,
           unnest(range(1, len(ticker_sentiment) + 1)) AS pos
    FROM ({ARTICLE_WINNERS_SQL}) w
)
WHERE m IS NOT NULL
"""

TOPICS_SQL = f"""
SELECT news_id, news_day_key, CAST(pos - 1 AS INTEGER) AS position, tp.topic AS topic_name,
       TRY_CAST(trim(tp.relevance_score) AS DOUBLE) AS topic_relevance_score
FROM (
    SELECT news_id, news_day_key, unnest(topics) AS tp, unnest(range(1, len(topics) + 1)) AS pos
    FROM ({ARTICLE_WINNERS_SQL}) w
)
WHERE tp IS NOT NULL
"""

CALENDAR_FROM_BARS_SQL = """
WITH s AS (SELECT make_date(CAST(year(min(batch_date)) AS BIGINT), 1, 1) AS start FROM daily_bars),
d AS (SELECT CAST(start + CAST(i AS INTEGER) AS DATE) AS full_date FROM s, range(1095) AS t(i))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS day_key, full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
       dayname(full_date) AS day_name
FROM d
"""
