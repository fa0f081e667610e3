"""Fact loading: resolve natural keys to dimension versions and conform to warehouse types.

A ticker resolves on a day to the company version carrying that ticker whose
validity range ``[effective_date, end_date)`` holds the day; the first version
of a company and region also covers every earlier day, so backfilled facts are
not lost.  When several versions match, a listed company wins over a delisted
one, then the latest effective date, then the smallest company id and region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions import columns as C
from marketmart.operators.common import keep_first
from marketmart.operators.dimensions import DIM_COMPANIES_SQL, DIM_NEWS_SQL
from marketmart.operators.staging import MENTIONS_SQL, STAGED_BARS_SQL, TOPICS_SQL

FACT_STOCK_PRICE_COLUMNS = [
    "company_id",
    "effective_date",
    "day_key",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "vwap",
    "num_transaction",
    "is_otc",
]

FACT_COMPANY_SENTIMENT_COLUMNS = [
    "company_id",
    "effective_date",
    "day_key",
    "news_id",
    "sentiment_score",
    "sentiment_label",
    "relevance_score",
]

FACT_NEWS_TOPIC_COLUMNS = ["news_id", "day_key", "topic_name", "topic_relevance_score"]

# Company attributes carried along with a resolved version.
RESOLVED_ATTRIBUTES = [
    "company_key",
    "company_name",
    "company_exchange_name",
    "company_region_name",
    "company_is_delisted",
    "company_sic_sector",
    "company_industry_name",
]


def company_validity(dim: DataFrame) -> DataFrame:
    """Company versions with their validity as day keys: [valid_from, valid_to).

    Works on the keyed dimension or on key-free versions; the key is carried
    when present.
    """
    first = F.min("effective_date").over(Window.partitionBy("company_id", "company_region_name"))
    return dim.select(
        F.col("company_ticker").alias("_ticker"),
        "company_id",
        "effective_date",
        *_attributes(dim),
        F.when(F.col("effective_date") == first, F.lit(0))
        .otherwise(C.date_to_key(F.to_date("effective_date")))
        .alias("_valid_from"),
        C.date_to_key(F.to_date("end_date")).alias("_valid_to"),
    )


def _attributes(dim: DataFrame) -> list[str]:
    return [c for c in RESOLVED_ATTRIBUTES if c in dim.columns]


def _key(resolved: DataFrame) -> list[str]:
    """The keys of the company version and the article, where rows were resolved against keyed dimensions."""
    return [c for c in ["company_key", "news_key"] if c in resolved.columns]


def _preference():
    return [
        F.col("company_is_delisted").asc_nulls_last(),
        F.col("effective_date").desc(),
        F.col("company_id").asc(),
        F.col("company_region_name").asc(),
    ]


def lookup_as_of(df: DataFrame, dim: DataFrame, ticker: str = "ticker", day: str = "day_key", unique: bool = False) -> DataFrame:
    """Attach the company version valid on each row's day; rows that do not resolve are dropped.

    With ``unique=False`` the lookup runs once per distinct (ticker, day) and
    is joined back, so an article-heavy ticker is resolved once per day rather
    than once per mention.  With ``unique=True`` (one row per ticker and day
    already, like staged bars) the rows are resolved directly.
    """
    versions = company_validity(dim)
    in_range = (F.col(day) >= F.col("_valid_from")) & (F.col("_valid_to").isNull() | (F.col(day) < F.col("_valid_to")))
    keep = ["company_id", "effective_date", *_attributes(dim)]
    if unique:
        matched = df.join(versions, F.col(ticker) == F.col("_ticker"), "inner").where(in_range)
        resolved = keep_first(matched, [ticker, day], _preference())
        return resolved.drop("_ticker", "_valid_from", "_valid_to")
    pairs = df.select(F.col(ticker).alias("_t"), F.col(day).alias("_d")).distinct()
    matched = pairs.join(versions, F.col("_t") == F.col("_ticker"), "inner").where(
        (F.col("_d") >= F.col("_valid_from")) & (F.col("_valid_to").isNull() | (F.col("_d") < F.col("_valid_to")))
    )
    resolved = keep_first(matched, ["_t", "_d"], _preference()).select("_t", "_d", *keep)
    joined = df.join(resolved, (F.col(ticker) == F.col("_t")) & (F.col(day) == F.col("_d")), "inner")
    return joined.drop("_t", "_d")


def lookup_all_versions(df: DataFrame, dim: DataFrame, ticker: str = "ticker") -> DataFrame:
    """Join every company version carrying the ticker, ignoring validity (one fact per version)."""
    versions = dim.select(F.col("company_ticker").alias("_ticker"), "company_id", "effective_date", *_attributes(dim))
    return df.join(versions, F.col(ticker) == F.col("_ticker"), "inner").drop("_ticker")


def lookup_news(rows: DataFrame, dim_news: DataFrame) -> DataFrame:
    """Attach ``news_key`` by content id; rows of articles that the dimension lacks are dropped."""
    return rows.join(dim_news.select("news_id", "news_key"), "news_id")


def apply_defaults(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """Fill the columns a warehouse table defaults when a load omits them.

    Company versions get ``effective_date`` (the load date), an open
    ``end_date`` and ``is_current``; articles get ``update_at``; price facts
    get ``is_otc`` false.
    """
    load_time = as_of if as_of is not None else F.current_timestamp()
    if table == "dim_companies":
        defaults = {"effective_date": load_time, "end_date": F.lit(None).cast("timestamp"), "is_current": F.lit(True)}
    elif table == "dim_news":
        defaults = {"update_at": load_time}
    elif table == "fact_stock_price":
        defaults = {"is_otc": F.lit(False)}
    else:
        defaults = {}
    for name, value in defaults.items():
        df = df.withColumn(name, F.coalesce(F.col(name), value) if name in df.columns else value)
    return df


def conform_bars(resolved: DataFrame, fill_otc: bool = True, carried: tuple[str, ...] = ()) -> DataFrame:
    """Warehouse types for resolved bars, with columns ``carried`` along, plus ``_fits`` telling whether every value fits its type."""
    measures = [
        C.round_decimal("open_price", 10, 2).alias("open_price"),
        C.round_decimal("high_price", 10, 2).alias("high_price"),
        C.round_decimal("low_price", 10, 2).alias("low_price"),
        C.round_decimal("close_price", 10, 2).alias("close_price"),
        C.round_bigint(F.coalesce("volume", F.lit(0.0))).alias("volume"),
        C.round_decimal(F.coalesce("vwap", F.lit(0.0)), 12, 6).alias("vwap"),
        F.coalesce("num_transaction", F.lit(0).cast("bigint")).alias("num_transaction"),
        (F.coalesce("is_otc", F.lit(False)) if fill_otc else F.col("is_otc")).alias("is_otc"),
    ]
    out = resolved.select("company_id", "effective_date", "day_key", *_key(resolved), *carried, *measures)
    fits = F.lit(True)
    for c in ("open_price", "high_price", "low_price", "close_price", "volume", "vwap"):
        fits = fits & F.col(c).isNotNull()
    return out.withColumn("_fits", fits)


def build_fact_stock_price_with_rejects(
    staged_bars: DataFrame, dim_companies: DataFrame, versions: str = "as_of", fill_otc: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Price facts and the resolved bars set aside because a value overflows its type."""
    if versions == "as_of":
        resolved = lookup_as_of(staged_bars, dim_companies, unique=True)
    else:
        resolved = lookup_all_versions(staged_bars, dim_companies)
    conformed = conform_bars(resolved, fill_otc)
    facts = conformed.where("_fits").select(*FACT_STOCK_PRICE_COLUMNS)
    rejects = conformed.where(~F.col("_fits")).drop("_fits")
    return facts, rejects


def build_fact_stock_price(staged_bars: DataFrame, dim_companies: DataFrame, versions: str = "as_of") -> DataFrame:
    """Daily price facts: one row per resolved bar, conformed to warehouse types."""
    return build_fact_stock_price_with_rejects(staged_bars, dim_companies, versions)[0]


def mention_required() -> Column:
    """Whether a mention has all values that its fact needs."""
    return (
        F.col("relevance_score").isNotNull()
        & F.col("sentiment_score").isNotNull()
        & F.col("sentiment_label").isNotNull()
        & F.col("news_day_key").isNotNull()
    )


def build_fact_company_sentiment_with_rejects(
    mentions: DataFrame, dim_news: DataFrame | None, dim_companies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Company sentiment facts and the loadable-article mentions quarantined for NULL values.

    ``dim_news=None`` means the mentions come from the same staged articles the
    news dimension is built from, so every mention with a publish day belongs
    to a loaded article and the membership join is skipped.
    """
    if dim_news is None:
        known = mentions.where(F.col("news_day_key").isNotNull())
    else:
        known = mentions.join(dim_news.select("news_id"), "news_id", "left_semi")
    ok = mention_required()
    rejects = known.where(~ok)
    resolved = lookup_as_of(known.where(ok), dim_companies, day="news_day_key")
    first = keep_first(resolved, ["company_id", "news_id"], [F.col("position").asc()])
    facts = first.select(
        "company_id",
        "effective_date",
        F.col("news_day_key").alias("day_key"),
        "news_id",
        "sentiment_score",
        "sentiment_label",
        "relevance_score",
        *_key(first),
    )
    return facts, rejects


def build_fact_company_sentiment(mentions: DataFrame, dim_news: DataFrame | None, dim_companies: DataFrame) -> DataFrame:
    """Per-company sentiment facts from article mentions, one per company and article."""
    facts, _ = build_fact_company_sentiment_with_rejects(mentions, dim_news, dim_companies)
    return facts.select(*FACT_COMPANY_SENTIMENT_COLUMNS)


def build_fact_news_topic_with_rejects(
    topics: DataFrame, dim_news: DataFrame | None, *carried: str
) -> tuple[DataFrame, DataFrame]:
    """Topic facts, with columns ``carried`` along, and the topic rows quarantined (orphan article, NULL name, relevance or day).

    ``dim_news=None``: the topics come from the articles the dimension is built
    from, so an article is loaded exactly when it has a publish day.
    """
    if dim_news is None:
        flagged = topics.withColumn("_known", F.when(F.col("news_day_key").isNotNull(), F.lit(True)))
    else:
        flagged = topics.join(dim_news.select("news_id", F.lit(True).alias("_known")), "news_id", "left")
    ok = (
        F.col("_known").isNotNull()
        & F.col("topic_name").isNotNull()
        & F.col("topic_relevance_score").isNotNull()
        & F.col("news_day_key").isNotNull()
    )
    rejects = flagged.where(~ok).drop("_known")
    first = keep_first(flagged.where(ok), ["news_id", "topic_name"], [F.col("position").asc()])
    facts = first.select(
        "news_id", F.col("news_day_key").alias("day_key"), "topic_name", "topic_relevance_score", *carried
    )
    return facts, rejects


def build_fact_news_topic(topics: DataFrame, dim_news: DataFrame | None, *carried: str) -> DataFrame:
    """Topic facts: one row per article and topic."""
    return build_fact_news_topic_with_rejects(topics, dim_news, *carried)[0]


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements stating the facts (raw tables as views).

COMPANY_VALIDITY_SQL = f"""
SELECT *,
       CASE WHEN effective_date = min(effective_date) OVER (PARTITION BY company_id, company_region_name) THEN 0
            ELSE CAST(strftime(effective_date, '%Y%m%d') AS INTEGER) END AS valid_from,
       CAST(strftime(end_date, '%Y%m%d') AS INTEGER) AS valid_to
FROM ({DIM_COMPANIES_SQL}) d
"""

COMPANY_AS_OF_SQL = f"""
SELECT b.ticker, b.day_key, v.company_id, v.effective_date, v.company_name, v.company_exchange_name,
       v.company_region_name, v.company_is_delisted
FROM ({STAGED_BARS_SQL}) b
JOIN ({COMPANY_VALIDITY_SQL}) v
  ON v.company_ticker = b.ticker AND b.day_key >= v.valid_from AND (v.valid_to IS NULL OR b.day_key < v.valid_to)
QUALIFY row_number() OVER (
    PARTITION BY b.ticker, b.day_key
    ORDER BY v.company_is_delisted ASC NULLS LAST, v.effective_date DESC, v.company_id, v.company_region_name) = 1
"""

FACT_STOCK_PRICE_SQL = f"""
WITH resolved AS (
    SELECT b.*, v.company_id, v.effective_date
    FROM ({STAGED_BARS_SQL}) b
    JOIN ({COMPANY_VALIDITY_SQL}) v
      ON v.company_ticker = b.ticker AND b.day_key >= v.valid_from AND (v.valid_to IS NULL OR b.day_key < v.valid_to)
    QUALIFY row_number() OVER (
        PARTITION BY b.ticker, b.day_key
        ORDER BY v.company_is_delisted ASC NULLS LAST, v.effective_date DESC, v.company_id, v.company_region_name) = 1
), conformed AS (
    SELECT company_id, effective_date, day_key,
           TRY_CAST(round(TRY_CAST(open_price AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS open_price,
           TRY_CAST(round(TRY_CAST(high_price AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS high_price,
           TRY_CAST(round(TRY_CAST(low_price AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS low_price,
           TRY_CAST(round(TRY_CAST(close_price AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS close_price,
           TRY_CAST(round(TRY_CAST(coalesce(volume, 0) AS DECIMAL(38,6)), 0) AS BIGINT) AS volume,
           TRY_CAST(round(TRY_CAST(coalesce(vwap, 0) AS DECIMAL(38,10)), 6) AS DECIMAL(12,6)) AS vwap,
           coalesce(num_transaction, 0) AS num_transaction,
           coalesce(is_otc, false) AS is_otc
    FROM resolved
)
SELECT * FROM conformed
WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
  AND volume IS NOT NULL AND vwap IS NOT NULL
"""

FACT_COMPANY_SENTIMENT_SQL = f"""
WITH known AS (
    SELECT m.* FROM ({MENTIONS_SQL}) m
    WHERE m.news_id IN (SELECT news_id FROM ({DIM_NEWS_SQL}) d)
      AND relevance_score IS NOT NULL AND sentiment_score IS NOT NULL AND sentiment_label IS NOT NULL
      AND news_day_key IS NOT NULL
), resolved AS (
    SELECT k.*, v.company_id, v.effective_date
    FROM known k
    JOIN ({COMPANY_VALIDITY_SQL}) v
      ON v.company_ticker = k.ticker AND k.news_day_key >= v.valid_from
     AND (v.valid_to IS NULL OR k.news_day_key < v.valid_to)
    QUALIFY row_number() OVER (
        PARTITION BY k.news_id, k.position
        ORDER BY v.company_is_delisted ASC NULLS LAST, v.effective_date DESC, v.company_id, v.company_region_name) = 1
)
SELECT company_id, effective_date, news_day_key AS day_key, news_id, sentiment_score, sentiment_label, relevance_score
FROM resolved
QUALIFY row_number() OVER (PARTITION BY company_id, news_id ORDER BY position) = 1
"""

FACT_NEWS_TOPIC_SQL = f"""
SELECT news_id, news_day_key AS day_key, topic_name, topic_relevance_score
FROM ({TOPICS_SQL}) t
WHERE news_id IN (SELECT news_id FROM ({DIM_NEWS_SQL}) d)
  AND topic_name IS NOT NULL AND topic_relevance_score IS NOT NULL AND news_day_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY news_id, topic_name ORDER BY position) = 1
"""
