"""Queries without a SQL statement, checked against brute-force versions computed in the test."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from marketmart.plans import jobs
from marketmart.plans.inputs import Warehouse


def _article_tickers(spark, root):
    winners = Warehouse(spark, root).article_winners
    rows = winners.select("news_id", F.col("ticker_sentiment.ticker").alias("t")).collect()
    return {r["news_id"]: sorted({t for t in (r["t"] or []) if t is not None}) for r in rows}


def _pair_weights(spark, root):
    weights = Counter()
    for tickers in _article_tickers(spark, root).values():
        for i, a in enumerate(tickers):
            for b in tickers[i + 1 :]:
                weights[(a, b)] += 1
    return weights


def test_comention_components_match_union_find(spark, sf001):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), w in _pair_weights(spark, sf001).items():
        if w >= 3:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["ticker"]: (r["component"], r["component_size"]) for r in jobs.comention_components(spark, sf001).collect()}
    assert got == expected


def test_ticker_rank_matches_power_iteration(spark, sf001):
    weights = _pair_weights(spark, sf001)
    nodes = sorted({n for pair in weights for n in pair})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in weights.items():
        w[index[a], index[b]] += c
        w[index[b], index[a]] += c
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        nxt = (1 - 0.85) / len(nodes) + 0.85 * (r @ p)
        done = np.abs(nxt - r).sum() < 1e-12
        r = nxt
        if done:
            break
    r = r / r.sum()
    got = {row["ticker"]: row["rank"] for row in jobs.ticker_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert math.isclose(got[n], r[index[n]], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_approx_distinct_within_bounds(spark, sf001):
    mentions = Warehouse(spark, sf001).mentions.where(F.col("ticker").isNotNull() & F.col("news_day_key").isNotNull())
    exact = {
        r[0]: r[1]
        for r in mentions.groupBy((F.floor(F.col("news_day_key") / 100)).alias("m")).agg(F.count_distinct("ticker")).collect()
    }
    got = {int(r["month_start"].strftime("%Y%m")): r["distinct_tickers"] for r in jobs.approx_distinct_mentions(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_daily_articles_within_bounds(spark, sf001):
    from marketmart.functions import columns as C

    raw = Warehouse(spark, sf001).raw("news_articles")
    exact = {
        r[0]: r[1]
        for r in raw.select(C.article_id().alias("i"), C.publish_day_key("time_published").alias("d"))
        .where("d IS NOT NULL")
        .groupBy("d")
        .agg(F.count_distinct("i"))
        .collect()
    }
    got = {r["day_key"]: r["articles"] for r in jobs.approx_daily_article_count(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_quantiles_are_closes_near_their_rank(spark, sf001):
    closes = defaultdict(list)
    for r in jobs.build_fact_stock_price(spark, sf001).select("company_id", "close_price").collect():
        closes[r[0]].append(float(r[1]))
    for row in jobs.approx_close_quantiles(spark, sf001).collect():
        values = sorted(closes[row["company_id"]])
        n = len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_heavy_mentions_exact_threshold(spark, sf001):
    mentions = Warehouse(spark, sf001).mentions.where(F.col("ticker").isNotNull() & F.col("news_day_key").isNotNull())
    counts = Counter((r[0] // 100, r[1]) for r in mentions.select("news_day_key", "ticker").collect())
    totals = Counter()
    for (m, _), c in counts.items():
        totals[m] += c
    expected = {k for k, c in counts.items() if c >= 0.01 * totals[k[0]]}
    got = {(int(r["month_start"].strftime("%Y%m")), r["ticker"]) for r in jobs.approx_heavy_mentions(spark, sf001).collect()}
    assert got == expected


def test_odd_tables_keep_keys_unique(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    keyed = {
        "stage_bars": ["ticker", "day_key"],
        "stage_news": ["news_id"],
        "stage_companies": ["company_id", "snapshot_date", "company_region_name"],
        "build_dim_companies": ["company_id", "company_region_name", "effective_date"],
        "build_dim_news": ["news_id"],
        "build_fact_stock_price": ["company_id", "day_key"],
        "build_fact_company_sentiment": ["company_id", "news_id"],
        "build_fact_news_topic": ["news_id", "topic_name"],
        "explode_mentions": ["news_id", "position"],
        "monthly_ohlc": ["company_id", "period_start"],
        "portfolio_performance": ["portfolio_id", "day_key"],
        "news_price_impact": ["company_id", "day_key"],
        "bar_gaps": ["company_id", "day_key"],
        "load_metrics": ["snapshot_date"],
        "duplicate_articles": ["news_id"],
    }
    for name, key in keyed.items():
        df = getattr(jobs, name)(spark, root)
        dupes = df.groupBy(*key).count().where("count > 1").count()
        assert dupes == 0, name
    dim = jobs.build_dim_companies(spark, root)
    assert dim.where("is_current").groupBy("company_id", "company_region_name").count().where("count > 1").count() == 0
    assert dim.select("company_key").distinct().count() == dim.count()

