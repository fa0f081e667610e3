"""Company, sector and portfolio analyses."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.analytics.news import current_attributes
from marketmart.analytics.prices import daily_returns
from marketmart.functions import columns as C
from marketmart.operators.dimensions import DIM_COMPANIES_SQL
from marketmart.operators.facts import COMPANY_VALIDITY_SQL, FACT_COMPANY_SENTIMENT_SQL, FACT_STOCK_PRICE_SQL, lookup_as_of
from marketmart.operators.staging import STAGED_BARS_SQL


def exchange_region_summary(dim_companies: DataFrame) -> DataFrame:
    """Current companies by region, exchange and sector with subtotals and delisted counts."""
    cur = dim_companies.where("is_current").select(
        F.col("company_region_name").alias("region"),
        F.col("company_exchange_name").alias("exchange"),
        F.col("company_sic_sector").alias("sector"),
        "company_id",
        "company_is_delisted",
    )
    grouped = cur.rollup("region", "exchange", "sector").agg(
        F.count_distinct("company_id").alias("companies"),
        F.count_distinct(F.when(F.col("company_is_delisted"), F.col("company_id"))).alias("delisted"),
        (3 - F.grouping("region") - F.grouping("exchange") - F.grouping("sector")).cast("int").alias("level"),
    )
    return grouped.select("region", "exchange", "sector", "level", "companies", "delisted")


def delisted_activity(dim_companies: DataFrame, fact_stock_price: DataFrame, fact_company_sentiment: DataFrame) -> DataFrame:
    """Trading and news activity of companies on or after the day they are first marked delisted."""
    delisted = (
        dim_companies.where(F.col("company_is_delisted"))
        .groupBy("company_id")
        .agg(F.to_date(F.min("effective_date")).alias("delisted_on"))
        .withColumn("_from", C.date_to_key("delisted_on"))
    )
    bars = fact_stock_price.join(delisted.select("company_id", "_from"), "company_id").groupBy("company_id").agg(
        F.count(F.when(F.col("day_key") >= F.col("_from"), 1)).alias("bars_after"),
        F.max("day_key").alias("last_bar_day"),
    )
    mentions = (
        fact_company_sentiment.join(delisted.select("company_id", "_from"), "company_id")
        .where(F.col("day_key") >= F.col("_from"))
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("mentions_after"))
    )
    return (
        delisted.join(bars, "company_id", "left")
        .join(mentions, "company_id", "left")
        .select(
            "company_id",
            "delisted_on",
            F.coalesce("bars_after", F.lit(0)).cast("bigint").alias("bars_after"),
            F.coalesce("mentions_after", F.lit(0)).cast("bigint").alias("mentions_after"),
            F.col("last_bar_day").cast("int").alias("last_bar_day"),
        )
    )


def sector_performance(monthly_ohlc: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Monthly mean return and total volume by sector and industry, with sector subtotals and a total."""
    w = Window.partitionBy("company_id").orderBy("period_start")
    close = F.col("close_price").cast("double")
    returns = monthly_ohlc.withColumn("monthly_return", C.safe_ratio(close, F.lag(close).over(w)) - 1)
    attrs = current_attributes(
        dim_companies, F.col("company_sic_sector").alias("sector"), F.col("company_industry_name").alias("industry")
    )
    joined = returns.join(attrs, "company_id", "left").withColumnRenamed("period_start", "month_start")
    grouped = (
        joined.rollup("month_start", "sector", "industry")
        .agg(
            F.count_distinct(F.when(F.col("monthly_return").isNotNull(), F.col("company_id"))).alias("companies"),
            F.avg("monthly_return").alias("mean_return"),
            F.sum("volume").cast("bigint").alias("total_volume"),
            F.grouping("month_start").alias("_gm"),
            (2 - F.grouping("sector") - F.grouping("industry")).cast("int").alias("level"),
        )
        .where(F.col("_gm") == 0)
    )
    return grouped.select("month_start", "sector", "industry", "level", "companies", "mean_return", "total_volume")


def carried_closes(tickers: DataFrame, staged_bars: DataFrame, max_close: float = 1e8) -> DataFrame:
    """One row per ticker of ``tickers`` and trading day from its first bar on, with its last ``close``.

    ``day_before`` is the trading day before and ``close_before`` the last close on it, NULL if there is none.
    """
    # One row per trading day: the table is bounded by the calendar.
    days = F.broadcast(staged_bars.select("day_key").distinct())
    # Bars are many but compress well, so the planner may take them for small enough to broadcast.
    bars = staged_bars.where(F.col("close_price") < max_close).select("ticker", "day_key", "close_price").hint("merge")
    series = Window.partitionBy("ticker").orderBy("day_key")
    return (
        tickers.select("ticker").distinct().crossJoin(days)
        .join(bars, ["ticker", "day_key"], "left")
        .withColumn("close", F.last("close_price", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("day_before", F.lag("day_key").over(series))
        .withColumn("close_before", F.lag("close").over(series))
        .where(F.col("close").isNotNull())
        .drop("close_price")
    )


def open_positions(holdings: DataFrame) -> DataFrame:
    """Each position once, with its days as day keys: held from ``_from`` up to, not including, ``_to`` (NULL: still held)."""
    return (
        holdings.dropDuplicates()
        .where(F.col("shares").isNotNull())
        .select(
            "portfolio_id",
            "ticker",
            "shares",
            F.coalesce(C.date_to_key("opened_on"), F.lit(0)).alias("_from"),
            C.date_to_key("closed_on").alias("_to"),
        )
    )


def priced_positions(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """One row per position and trading day on which it is held and priced, with the columns of ``closes``.

    Positions meet their ticker's days in the join itself.  Expanded to days beforehand they would be many times
    as large as the planner takes them for, and be broadcast.
    """
    # By day as well as ticker, so that the days of a ticker that many portfolios hold are dealt over tasks.
    dealt = closes.repartition("ticker", "day_key")
    held = (F.col("day_key") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("day_key") < F.col("_to")))
    return dealt.join(positions.withColumnRenamed("ticker", "_ticker"), (F.col("ticker") == F.col("_ticker")) & held).drop("_ticker")


def portfolio_performance(holdings: DataFrame, staged_bars: DataFrame, max_close: float = 1e8) -> DataFrame:
    """Daily value, return and drawdown per portfolio, each holding priced at its last close."""
    positions = open_positions(holdings)
    values = (
        priced_positions(positions, carried_closes(positions, staged_bars, max_close))
        .groupBy("portfolio_id", "day_key")
        .agg(F.sum(F.col("shares") * F.col("close")).alias("value"))
    )
    w = Window.partitionBy("portfolio_id").orderBy("day_key")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return values.select(
        "portfolio_id",
        "day_key",
        "value",
        (C.safe_ratio(F.col("value"), F.lag("value").over(w)) - 1).alias("daily_return"),
        (C.safe_ratio(F.col("value"), F.max("value").over(running)) - 1).alias("drawdown"),
    )


def portfolio_attribution(holdings: DataFrame, staged_bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly result of each portfolio by sector: value and weight at the month's end, gain and contribution.

    A position counts for the sector that its company had on the day; tickers of no known company form a
    group of their own, with a NULL sector.  The gain of a day is the change of the close since the trading day
    before, if the position was held on both.  A contribution is the gain's share of the portfolio's mean
    value in the month, so a month's contributions add up to the portfolio's return on it.
    """
    positions = open_positions(holdings)
    closes = carried_closes(positions, staged_bars)
    sectors = lookup_as_of(closes.select("ticker", "day_key"), versions, unique=True).select(
        "ticker", "day_key", F.col("company_sic_sector").alias("sector")
    )
    month_start = C.month_start(C.key_to_date(F.col("day_key"))).alias("month_start")
    ends = staged_bars.select("day_key").distinct().groupBy(month_start).agg(F.max("day_key").alias("_end"))
    closes = closes.join(sectors, ["ticker", "day_key"], "left").withColumn("month_start", month_start).join(F.broadcast(ends), "month_start")
    value = F.col("shares") * F.col("close")
    held_before = F.col("day_before") >= F.col("_from")
    parts = (
        priced_positions(positions, closes)
        .groupBy("portfolio_id", "month_start", "sector")
        .agg(
            F.sum(F.when(F.col("day_key") == F.col("_end"), value).otherwise(0.0)).alias("end_value"),
            F.sum(F.when(held_before & F.col("close_before").isNotNull(), F.col("shares") * (F.col("close") - F.col("close_before"))).otherwise(0.0)).alias("gain"),
            F.sum(value).alias("_value"),
            F.bit_or(F.expr("shiftleft(1L, day_key % 100)")).alias("_days"),  # one bit for each day of the month
        )
    )
    month = Window.partitionBy("portfolio_id", "month_start")
    mean = F.sum("_value").over(month) / F.bit_count(F.bit_or("_days").over(month))
    return parts.select(
        "portfolio_id",
        "month_start",
        "sector",
        "end_value",
        C.safe_ratio(F.col("end_value"), F.sum("end_value").over(month)).alias("weight"),
        "gain",
        C.safe_ratio(F.col("gain"), mean).alias("contribution"),
    )


# --------------------------------------------------------------------------- peer correlation

# Companies per block when correlating a sector's companies block by block.
CORRELATION_BLOCK = 64


def _pair_stats_schema() -> str:
    return "sector string, company_a string, company_b string, common_days bigint, correlation double"


def _block_pairs(min_days: int):
    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame(
            {"sector": [], "company_a": [], "company_b": [], "common_days": [], "correlation": []}
        ).astype({"common_days": "int64", "correlation": "float64"})
        if pdf.empty:
            return empty
        sector = pdf["sector"].iloc[0]
        left = pdf[pdf["_side"] == 0]
        right = pdf[pdf["_side"] == 1]
        if left.empty or right.empty:
            return empty
        lx = left.pivot_table(index="day_key", columns="company_id", values="daily_return", aggfunc="first")
        rx = right.pivot_table(index="day_key", columns="company_id", values="daily_return", aggfunc="first")
        idx = lx.index.union(rx.index)
        lx, rx = lx.reindex(idx), rx.reindex(idx)
        lm, rm = lx.notna().to_numpy(float), rx.notna().to_numpy(float)
        lv, rv = np.nan_to_num(lx.to_numpy(float)), np.nan_to_num(rx.to_numpy(float))
        n = lm.T @ rm
        sx, sy = lv.T @ rm, lm.T @ rv
        sxx, syy = (lv * lv).T @ rm, lm.T @ (rv * rv)
        sxy = lv.T @ rv
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sxy - sx * sy / n
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            corr = cov / np.sqrt(vx * vy)
        tol = 1e-12
        ok = (n >= min_days) & (vx > tol * np.maximum(sxx, 1.0)) & (vy > tol * np.maximum(syy, 1.0))
        a_ids = np.asarray(lx.columns, dtype=object)
        b_ids = np.asarray(rx.columns, dtype=object)
        ai, bi = np.nonzero(ok & (a_ids[:, None] < b_ids[None, :]))
        return pd.DataFrame(
            {
                "sector": sector,
                "company_a": a_ids[ai],
                "company_b": b_ids[bi],
                "common_days": n[ai, bi].astype("int64"),
                "correlation": np.clip(corr[ai, bi], -1.0, 1.0),
            }
        )

    return compute


def sector_peer_correlation(
    prices: DataFrame, dim_companies: DataFrame, min_days: int = 20, block: int = CORRELATION_BLOCK
) -> DataFrame:
    """Pearson correlation of daily returns for each pair of companies in one sector.

    Pairs are never materialised day by day.  Companies of a sector are cut
    into blocks of ``block``; each block pair becomes one group whose returns
    are pivoted to day x company matrices, and all pair sums (count, sums,
    squares, cross products over common days) come from a few matrix products.
    A return row is copied once per block of its sector, so the copy factor is
    the number of blocks, not the number of companies.
    """
    sectors = current_attributes(dim_companies, F.col("company_sic_sector").alias("sector")).where(
        F.col("sector").isNotNull()
    )
    returns = daily_returns(prices).where(F.col("daily_return").isNotNull()).select("company_id", "day_key", "daily_return")
    ranked = sectors.withColumn(
        "_block", ((F.dense_rank().over(Window.partitionBy("sector").orderBy("company_id")) - 1) / block).cast("int")
    )
    blocks = ranked.groupBy("sector").agg(F.max("_block").alias("_nblocks"))
    tagged = returns.join(ranked, "company_id").join(blocks, "sector")
    other = F.explode(F.sequence(F.lit(0), F.col("_nblocks"))).alias("_other")
    fanned = tagged.select("sector", "company_id", "day_key", "daily_return", "_block", other)
    # Row of block b joins pair (b, o) as the left side and pair (o, b) as the right side.
    left = fanned.where(F.col("_other") >= F.col("_block")).select(
        "sector", F.col("_block").alias("_bi"), F.col("_other").alias("_bj"), F.lit(0).alias("_side"),
        "company_id", "day_key", "daily_return",
    )
    right = fanned.where(F.col("_other") <= F.col("_block")).select(
        "sector", F.col("_other").alias("_bi"), F.col("_block").alias("_bj"), F.lit(1).alias("_side"),
        "company_id", "day_key", "daily_return",
    )
    return (
        left.unionByName(right)
        .groupBy("sector", "_bi", "_bj")
        .applyInPandas(_block_pairs(min_days), schema=_pair_stats_schema())
    )


def ticker_history(dim_companies: DataFrame) -> DataFrame:
    """Who held each ticker when: one row per ticker and holder with the day range it held it.

    Tickers are reused after a company vanishes, so a ticker maps to a
    company only together with a date.  Consecutive versions of one company
    with the same ticker are merged into one holding (gaps-and-islands over the
    company's versions).  A holding ends at the latest when another company
    takes the ticker, as a vanished company's last version stays open.
    """
    w = Window.partitionBy("company_id", "company_region_name").orderBy("effective_date")
    marked = dim_companies.withColumn(
        "_new", F.coalesce(F.lag("company_ticker").over(w) != F.col("company_ticker"), F.lit(True)).cast("int")
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    held = marked.groupBy("company_ticker", "company_id", "company_region_name", "_run").agg(
        F.min("effective_date").alias("held_from"),
        F.max("end_date").alias("_last_end"),
        F.max(F.col("end_date").isNull().cast("int")).alias("_open"),
    )
    held = held.withColumn("_end", F.when(F.col("_open") == 0, F.col("_last_end")))
    others = held.select(F.col("company_ticker").alias("_ticker"), F.col("company_id").alias("_other"), F.col("held_from").alias("_taken"))
    taken = (
        (F.col("company_ticker") == F.col("_ticker")) & (F.col("company_id") != F.col("_other")) & (F.col("held_from") < F.col("_taken"))
    )
    holding = [F.col("company_ticker").alias("ticker"), "company_id", "company_region_name", "held_from"]
    ends = held.join(others, taken, "left").groupBy(*holding, "_end").agg(F.min("_taken").alias("_taken"))
    return ends.select("ticker", "company_id", "company_region_name", "held_from", F.least("_end", "_taken").alias("held_until"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (as views) stating each analysis.

EXCHANGE_REGION_SUMMARY_SQL = f"""
SELECT company_region_name AS region, company_exchange_name AS exchange, company_sic_sector AS sector,
       CAST(3 - grouping(company_region_name) - grouping(company_exchange_name) - grouping(company_sic_sector) AS INTEGER) AS level,
       count(DISTINCT company_id) AS companies,
       count(DISTINCT CASE WHEN company_is_delisted THEN company_id END) AS delisted
FROM ({DIM_COMPANIES_SQL}) d
WHERE is_current
GROUP BY ROLLUP (company_region_name, company_exchange_name, company_sic_sector)
"""

DELISTED_ACTIVITY_SQL = f"""
WITH d AS (
    SELECT company_id, CAST(min(effective_date) AS DATE) AS delisted_on,
           CAST(strftime(min(effective_date), '%Y%m%d') AS INTEGER) AS from_key
    FROM ({DIM_COMPANIES_SQL}) x WHERE company_is_delisted GROUP BY 1
), b AS (
    SELECT d.company_id, count(*) FILTER (WHERE f.day_key >= d.from_key) AS bars_after, max(f.day_key) AS last_bar_day
    FROM d JOIN ({FACT_STOCK_PRICE_SQL}) f USING (company_id) GROUP BY 1
), m AS (
    SELECT d.company_id, count(*) AS mentions_after
    FROM d JOIN ({FACT_COMPANY_SENTIMENT_SQL}) f USING (company_id) WHERE f.day_key >= d.from_key GROUP BY 1
)
SELECT d.company_id, d.delisted_on, coalesce(b.bars_after, 0) AS bars_after,
       coalesce(m.mentions_after, 0) AS mentions_after, CAST(b.last_bar_day AS INTEGER) AS last_bar_day
FROM d LEFT JOIN b USING (company_id) LEFT JOIN m USING (company_id)
"""

PORTFOLIO_PERFORMANCE_SQL = f"""
WITH bars AS ({STAGED_BARS_SQL}),
days AS (SELECT DISTINCT day_key FROM bars),
pos AS (SELECT DISTINCT * FROM portfolio_holdings WHERE shares IS NOT NULL),
held AS (
    SELECT p.portfolio_id, p.ticker, p.shares, d.day_key
    FROM pos p JOIN days d
      ON d.day_key >= CAST(strftime(p.opened_on, '%Y%m%d') AS INTEGER)
     AND (p.closed_on IS NULL OR d.day_key < CAST(strftime(p.closed_on, '%Y%m%d') AS INTEGER))
),
priced AS (
    SELECT h.portfolio_id, h.day_key, h.shares * b.close_price AS v
    FROM held h ASOF JOIN (SELECT ticker, day_key, close_price FROM bars WHERE close_price < 1e8) b
      ON h.ticker = b.ticker AND h.day_key >= b.day_key
),
vals AS (SELECT portfolio_id, day_key, sum(v) AS value FROM priced GROUP BY 1, 2)
SELECT portfolio_id, day_key, value,
       value / nullif(lag(value) OVER w, 0) - 1 AS daily_return,
       value / nullif(max(value) OVER (PARTITION BY portfolio_id ORDER BY day_key ROWS UNBOUNDED PRECEDING), 0) - 1 AS drawdown
FROM vals
WINDOW w AS (PARTITION BY portfolio_id ORDER BY day_key)
"""

PORTFOLIO_ATTRIBUTION_SQL = f"""
WITH bars AS ({STAGED_BARS_SQL}),
days AS (
    SELECT day_key, lag(day_key) OVER (ORDER BY day_key) AS day_before, day_key // 100 AS month,
           day_key = max(day_key) OVER (PARTITION BY day_key // 100) AS is_end
    FROM (SELECT DISTINCT day_key FROM bars)
),
held AS (
    SELECT p.*, d.*, d.day_before >= CAST(strftime(p.opened_on, '%Y%m%d') AS INTEGER) AS held_before
    FROM (SELECT DISTINCT * FROM portfolio_holdings WHERE shares IS NOT NULL) p JOIN days d
      ON d.day_key >= CAST(strftime(p.opened_on, '%Y%m%d') AS INTEGER)
     AND (p.closed_on IS NULL OR d.day_key < CAST(strftime(p.closed_on, '%Y%m%d') AS INTEGER))
),
closes AS (SELECT ticker, day_key, close_price FROM bars WHERE close_price < 1e8),
priced AS (
    SELECT h.*, b.close_price AS close FROM held h ASOF JOIN closes b ON h.ticker = b.ticker AND h.day_key >= b.day_key
),
compared AS (
    SELECT h.*, b.close_price AS close_before
    FROM priced h ASOF LEFT JOIN closes b ON h.ticker = b.ticker AND h.day_before >= b.day_key
),
sectors AS (
    SELECT t.ticker, t.day_key, v.company_sic_sector AS sector
    FROM (SELECT DISTINCT ticker, day_key FROM priced) t JOIN ({COMPANY_VALIDITY_SQL}) v
      ON v.company_ticker = t.ticker AND t.day_key >= v.valid_from AND (v.valid_to IS NULL OR t.day_key < v.valid_to)
    QUALIFY row_number() OVER (
        PARTITION BY t.ticker, t.day_key
        ORDER BY v.company_is_delisted ASC NULLS LAST, v.effective_date DESC, v.company_id, v.company_region_name) = 1
),
months AS (
    SELECT portfolio_id, month, sum(shares * close) / count(DISTINCT day_key) AS mean_value,
           sum(shares * close) FILTER (is_end) AS whole
    FROM priced GROUP BY ALL
),
parts AS (
    SELECT portfolio_id, month, sector, coalesce(sum(shares * close) FILTER (is_end), 0) AS end_value,
           sum(CASE WHEN held_before AND close_before IS NOT NULL THEN shares * (close - close_before) ELSE 0 END) AS gain
    FROM compared LEFT JOIN sectors USING (ticker, day_key) GROUP BY ALL
)
SELECT portfolio_id, CAST(strptime(CAST(month * 100 + 1 AS VARCHAR), '%Y%m%d') AS DATE) AS month_start, sector, end_value,
       end_value / nullif(whole, 0) AS weight, gain, gain / nullif(mean_value, 0) AS contribution
FROM parts JOIN months USING (portfolio_id, month)
"""

SECTOR_PERFORMANCE_SQL = f"""
WITH f AS ({FACT_STOCK_PRICE_SQL}),
m AS (
    SELECT company_id, CAST(date_trunc('month', strptime(CAST(day_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month_start,
           arg_max(close_price, day_key) AS close_price, sum(volume) AS volume
    FROM f GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(close_price AS DOUBLE) / nullif(CAST(lag(close_price) OVER (PARTITION BY company_id ORDER BY month_start) AS DOUBLE), 0) - 1 AS monthly_return
    FROM m
),
cur AS (
    SELECT company_id, company_sic_sector AS sector, company_industry_name AS industry
    FROM ({DIM_COMPANIES_SQL}) d WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY company_region_name) = 1
)
SELECT month_start, sector, industry, CAST(2 - grouping(sector) - grouping(industry) AS INTEGER) AS level,
       count(DISTINCT CASE WHEN monthly_return IS NOT NULL THEN company_id END) AS companies,
       avg(monthly_return) AS mean_return, CAST(sum(volume) AS BIGINT) AS total_volume
FROM r LEFT JOIN cur USING (company_id)
GROUP BY month_start, ROLLUP (sector, industry)
"""

BAR_GAPS_SQL = f"""
WITH f AS ({FACT_STOCK_PRICE_SQL}),
days AS (SELECT DISTINCT day_key FROM ({STAGED_BARS_SQL}) b),
span AS (SELECT company_id, min(day_key) AS lo, max(day_key) AS hi FROM f GROUP BY 1),
missing AS (
    SELECT s.company_id, d.day_key FROM span s JOIN days d ON d.day_key BETWEEN s.lo AND s.hi
    WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.company_id = s.company_id AND f.day_key = d.day_key)
),
on_day AS (
    SELECT m.company_id, m.day_key, v.company_exchange_name
    FROM missing m JOIN ({COMPANY_VALIDITY_SQL}) v
      ON v.company_id = m.company_id AND m.day_key >= v.valid_from AND (v.valid_to IS NULL OR m.day_key < v.valid_to)
    QUALIFY row_number() OVER (
        PARTITION BY m.company_id, m.day_key
        ORDER BY v.company_is_delisted ASC NULLS LAST, v.effective_date DESC, v.company_region_name) = 1
)
SELECT company_id, day_key FROM on_day WHERE company_exchange_name <> 'OTHER'
"""

TICKER_HISTORY_SQL = f"""
WITH d AS ({DIM_COMPANIES_SQL}),
f AS (
    SELECT *, CASE WHEN lag(company_ticker) OVER w = company_ticker THEN 0 ELSE 1 END AS new_run
    FROM d
    WINDOW w AS (PARTITION BY company_id, company_region_name ORDER BY effective_date)
),
m AS (
    SELECT *, sum(new_run) OVER (PARTITION BY company_id, company_region_name ORDER BY effective_date
                                 ROWS UNBOUNDED PRECEDING) AS run
    FROM f
),
h AS (
    SELECT company_ticker AS ticker, company_id, company_region_name, min(effective_date) AS held_from,
           CASE WHEN bool_or(end_date IS NULL) THEN NULL ELSE max(end_date) END AS own_end
    FROM m GROUP BY company_ticker, company_id, company_region_name, run
)
SELECT ticker, company_id, company_region_name, held_from,
       least(own_end, (SELECT min(o.held_from) FROM h o
                       WHERE o.ticker = h.ticker AND o.company_id <> h.company_id AND o.held_from > h.held_from)) AS held_until
FROM h
"""
