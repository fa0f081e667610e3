"""Hand-written cases for column functions, staging rules, dimensions and sources.

All rows here are small, made-up inputs built by the tests themselves.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.analytics import companies
from marketmart.functions import columns as C
from marketmart.operators import common
from marketmart.operators import dimensions as D
from marketmart.operators import facts as FX
from marketmart.operators import staging as S
from marketmart.operators.keys import assign_keys
from marketmart.plans import jobs
from marketmart.sources import files


def test_normalize_exchange(spark):
    df = spark.createDataFrame([(x,) for x in ["NYSE", "NYSEARCA", "NASDAQ", "BATS", "nyse", None]], "e string")
    got = [r[0] for r in df.select(C.normalize_exchange("e")).collect()]
    assert got == ["NYSE", "NYSE", "NASDAQ", "OTHER", "OTHER", "OTHER"]


def test_split_list_trims_and_drops_empty(spark):
    df = spark.createDataFrame([("NASDAQ, NYSE,BATS , ,",)], "s string")
    assert df.select(C.split_list("s")).first()[0] == ["NASDAQ", "NYSE", "BATS"]


def test_content_id_matches_known_hash(spark):
    df = spark.createDataFrame([("20250417T093000", "Alpha rises", "https://example.test/a", "Up.")], "tp string, ti string, u string, s string")
    got = df.select(C.content_id("tp", "ti", "u", "s")).first()[0]
    assert got == "cecf97ac398ed78a49e425f7a77868c94f28f67938f922f44e26452795efc500"


def test_content_id_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    both = df.select(C.content_id("x", "y", "z"), C.content_id("x", "z")).first()
    assert both[0] == both[1]


def test_join_authors(spark):
    df = spark.createDataFrame([(["a", None, "b"],), (None,)], "a array<string>")
    assert [r[0] for r in df.select(C.join_authors("a")).collect()] == ["a, b", ""]


def test_epoch_day_key_ignores_session_zone(spark):
    df = spark.createDataFrame([(1744920000000,)], "t bigint")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(C.epoch_day_key("t"), C.epoch_day_key("t", "UTC", -1)).first()
            assert (row[0], row[1]) == (20250417, 20250416), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_publish_day_rejects_invalid_dates(spark):
    df = spark.createDataFrame([("20250417T0930",), ("20250230T000000",), ("garbage",), (None,)], "tp string")
    assert [r[0] for r in df.select(C.publish_day_key("tp")).collect()] == [20250417, None, None, None]


def test_calendar_attributes_and_span(spark):
    cal = S.build_calendar(spark, "2025-01-01")
    assert cal.count() == 1095
    assert cal.agg(F.max("full_date")).first()[0] == dt.date(2027, 12, 31)
    assert S.build_calendar(spark, "2024-01-01").agg(F.max("full_date")).first()[0] == dt.date(2026, 12, 30)
    rows = {r["day_key"]: r for r in cal.where(F.col("day_key").isin(20250105, 20251229)).collect()}
    assert (rows[20250105]["day_of_week"], rows[20250105]["week_of_year"], rows[20250105]["year"]) == (1, 1, 2025)
    assert (rows[20251229]["day_of_week"], rows[20251229]["week_of_year"], rows[20251229]["year"]) == (2, 1, 2025)
    later = S.build_calendar(spark, "2027-01-01", 1).first()
    assert (later["day_of_week"], later["week_of_year"], later["year"], later["day_name"]) == (6, 53, 2027, "Friday")


def test_decimal_rounding_and_overflow(spark):
    df = spark.createDataFrame([(1.005, 3e9), (0.004, 1.0), (1e8, 1.0), (-2.675, 2.5)], "p double, v double")
    rows = df.select(C.round_decimal("p", 10, 2), C.round_bigint("v")).collect()
    assert [float(r[0]) if r[0] is not None else None for r in rows] == [1.01, 0.0, None, -2.68]
    assert [r[1] for r in rows] == [3000000000, 1, 1, 3]


def _listing(snapshot, id_, name, ticker="T", exchange="NYSE", location="Ohio", delisted=False):
    return Row(
        id=id_, name=name, ticker=ticker, cik=None, cusip=None, exchange=exchange, isDelisted=delisted,
        category="c", sector=None, industry="i", sic=None, sicSector="s", sicIndustry="si", famasection=None,
        famaIndustry=None, currency="USD", location=location, snapshot_date=snapshot,
    )


LISTING_SCHEMA = (
    "id string, name string, ticker string, cik string, cusip string, exchange string, isDelisted boolean, "
    "category string, sector string, industry string, sic string, sicSector string, sicIndustry string, "
    "famasection string, famaIndustry string, currency string, location string, snapshot_date date"
)


def _markets(spark, *dates):
    rows = [("equity", "United States", "NASDAQ, NYSE,BATS", "09:30", "16:00", "open", None, d) for d in dates]
    return spark.createDataFrame(
        rows,
        "market_type string, region string, primary_exchanges string, local_open string, local_close string, "
        "current_status string, notes string, snapshot_date date",
    )


def test_scd2_history_two_months(spark):
    jan, feb = dt.date(2025, 1, 2), dt.date(2025, 2, 3)
    listings = spark.createDataFrame(
        [
            _listing(jan, "A", "Alpha", "AA"),
            _listing(jan, "B", "Beta", "BB"),
            _listing(jan, "C", "Gamma", "CC"),
            _listing(jan, "C", "Gamma", "CC"),
            _listing(feb, "A", "Alpha", "AA"),
            _listing(feb, "B", "Beta Inc", "BB"),
            _listing(feb, "D", "Delta", "DD"),
        ],
        LISTING_SCHEMA,
    )
    staged = S.stage_companies(listings, _markets(spark, jan, feb))
    dim = D.build_dim_companies(staged).collect()
    assert len(dim) == 5
    assert sum(r["is_current"] for r in dim) == 4
    b = sorted((r for r in dim if r["company_id"] == "B"), key=lambda r: r["effective_date"])
    assert b[0]["end_date"] == b[1]["effective_date"] and b[1]["company_name"] == "Beta Inc"
    assert sorted(r["company_key"] for r in dim) == [1, 2, 3, 4, 5]

    # Month by month gives the same history, and replaying February changes nothing.
    state = None
    offset = 0
    for month in (jan, feb, feb):
        batch = staged.where(F.col("snapshot_date") == F.lit(month))
        state, _ = D.scd2_merge(state, batch, offset)
        state = state.checkpoint()
        offset = int(state.agg(F.max("company_key")).first()[0] or 0)
    cols = D.DIM_COMPANY_COLUMNS
    assert sorted(tuple(r[c] for c in cols) for r in state.collect()) == sorted(tuple(r[c] for c in cols) for r in dim)


def test_a_company_that_moves_closes_its_version_in_the_old_region(spark):
    """A moves from X to Y in February, is missing in March and back in X in April; B stays in both regions."""
    days = [dt.date(2025, m, 2) for m in (1, 2, 3, 4)]
    places = [(0, "A", "X"), (1, "A", "Y"), (3, "A", "X"), *[(m, "B", r) for m in (0, 1, 2) for r in "XY"]]
    same = {c: "s" for c in D.DIM_COMPANY_COLUMNS[2:13] if c not in ("company_is_delisted", "company_region_name")}
    rows = [same | {"company_id": i, "company_region_name": r, "company_is_delisted": False, "snapshot_date": days[m]} for m, i, r in places]
    staged = spark.createDataFrame(rows)
    expected = {("A", "X", 1, 2), ("A", "Y", 2, 4), ("A", "X", 4, None), ("B", "X", 1, None), ("B", "Y", 1, None)}

    def versions(dim):
        return sorted(
            ((r["company_id"], r["company_region_name"], r["effective_date"].month, r["end_date"] and r["end_date"].month) for r in dim.collect()),
            key=str,
        )

    assert versions(D.build_dim_companies(staged)) == sorted(expected, key=str)
    state = None
    for day in days:
        state = D.scd2_merge(state, staged.where(F.col("snapshot_date") == F.lit(day)), 0)[0].checkpoint()
    assert versions(state) == sorted(expected, key=str)
    first = D.scd2_merge_months(None, staged.where(F.col("snapshot_date") == F.lit(days[0])), 0).checkpoint()
    assert versions(D.scd2_merge_months(first, staged.where(F.col("snapshot_date") > F.lit(days[0])), 2)) == sorted(expected, key=str)


def test_scd2_change_to_null_is_a_change(spark):
    jan, feb = dt.date(2025, 1, 2), dt.date(2025, 2, 3)
    listings = spark.createDataFrame(
        [_listing(jan, "A", "Alpha", location=None), _listing(feb, "A", "Alpha", location="Ohio")], LISTING_SCHEMA
    )
    staged = S.stage_companies(listings, _markets(spark, jan, feb))
    assert D.build_dim_companies(staged).count() == 2
    assert D.build_dim_companies(staged, null_safe=False).count() == 1


def test_region_join_drops_other_and_latest_snapshot_only(spark):
    jan = dt.date(2025, 1, 2)
    listings = spark.createDataFrame(
        [_listing(jan, "A", "Alpha", exchange="NYSEARCA"), _listing(jan, "B", "Beta", exchange="BATS")], LISTING_SCHEMA
    )
    markets = _markets(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 15))
    staged, dropped = S.stage_companies_with_drops(listings, markets)
    assert [r["company_id"] for r in staged.collect()] == ["A"]
    assert [r["company_id"] for r in dropped.collect()] == ["B"]
    assert S.stage_companies(listings, markets, latest_only=False).count() == 2


def test_stage_bars_latest_batch_wins_and_empty_batch(spark):
    schema = "ticker string, t bigint, o double, h double, l double, c double, v double, vw double, n bigint, otc boolean, batch_date date"
    t = 1744920000000
    rows = [
        ("X", t, 1.0, 2.0, 0.5, 1.5, 10.0, 1.2, 5, None, dt.date(2025, 4, 18)),
        ("X", t, 1.0, 2.0, 0.5, 1.5, 10.0, 1.2, 5, None, dt.date(2025, 4, 18)),
        ("X", t, 1.0, 2.0, 0.5, 1.6, 12.0, 1.2, 5, None, dt.date(2025, 4, 25)),
        ("Y", t, 1.0, 2.0, 0.5, 1.5, None, None, None, None, dt.date(2025, 4, 18)),
    ]
    staged = {r["ticker"]: r for r in S.stage_bars(spark.createDataFrame(rows, schema)).collect()}
    assert staged["X"]["close_price"] == 1.6 and staged["X"]["day_key"] == 20250417
    empty = S.stage_bars(spark.createDataFrame([], schema))
    assert empty.count() == 0 and empty.columns == S.STAGED_BAR_COLUMNS


def test_insert_only_news_keeps_first_version(spark):
    schema = (
        "title string, url string, time_published string, authors array<string>, summary string, source string, "
        "category_within_source string, source_domain string, topics array<struct<topic:string,relevance_score:string>>, "
        "overall_sentiment_score double, overall_sentiment_label string, "
        "ticker_sentiment array<struct<ticker:string,relevance_score:string,ticker_sentiment_score:string,ticker_sentiment_label:string>>, "
        "batch_date date"
    )
    article = ("Alpha rises", "https://example.test/a", "20250417T093000", ["a"], "Up.", "Wire", None, None)
    mentions = [("AA", " 0.5", "0.25", "Somewhat-Bullish"), ("BB", "", "0.1", "Neutral")]
    topics = [("Markets", "0.9"), ("Tech", "1.000000"), ("Energy", "x")]
    rows = [
        (*article, topics, 0.2, "Somewhat-Bullish", mentions, dt.date(2025, 4, 18)),
        (*article, topics, 0.2, "Somewhat-Bullish", mentions, dt.date(2025, 4, 18)),
        (*article, topics, 0.5, "Bullish", mentions, dt.date(2025, 4, 20)),
        ("Empty", "https://example.test/b", "20250417T1000", None, None, "Wire", None, None, [], 0.0, "Neutral", None, dt.date(2025, 4, 18)),
    ]
    raw = spark.createDataFrame(rows, schema)
    winners = S.article_winners(raw)
    dim = D.build_dim_news(S.project_news(winners)).collect()
    assert len(dim) == 2
    first = [r for r in dim if r["news_title"] == "Alpha rises"][0]
    assert first["news_overall_sentiment_score"] == 0.2 and first["update_at"].date() == dt.date(2025, 4, 18)
    m = S.explode_mentions(winners).orderBy("position").collect()
    assert [(r["ticker"], r["relevance_score"]) for r in m] == [("AA", 0.5), ("BB", None)]
    tp = S.explode_topics(winners).orderBy("position").collect()
    assert [(r["topic_name"], r["topic_relevance_score"]) for r in tp] == [("Markets", 0.9), ("Tech", 1.0), ("Energy", None)]


def test_assign_keys_equals_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("k")
    ).repartition(13)
    keyed = assign_keys(df, ["g", "k"], "key", offset=100, partitions=7)
    from pyspark.sql import Window

    expected = df.withColumn("key", F.row_number().over(Window.orderBy("g", "k")) + 100)
    got = sorted((r["k"], r["key"]) for r in keyed.collect())
    exp = sorted((r["k"], r["key"]) for r in expected.collect())
    assert got == exp


def test_as_of_lookup_prefers_listed_then_latest(spark):
    dim = spark.createDataFrame(
        [
            (1, "C1", "T", False, "R", dt.datetime(2025, 1, 2), dt.datetime(2025, 2, 3)),
            (2, "C1", "T", True, "R", dt.datetime(2025, 2, 3), None),
            (3, "C2", "T", False, "R", dt.datetime(2025, 2, 3), None),
        ],
        "company_key bigint, company_id string, company_ticker string, company_is_delisted boolean, "
        "company_region_name string, effective_date timestamp, end_date timestamp",
    ).withColumn("company_name", F.lit("n")).withColumn("company_exchange_name", F.lit("NYSE")).withColumn(
        "company_sic_sector", F.lit("s")
    ).withColumn("company_industry_name", F.lit("i"))
    bars = spark.createDataFrame([("T", 20241201), ("T", 20250110), ("T", 20250203), ("U", 20250203)], "ticker string, day_key int")
    got = {r["day_key"]: r["company_key"] for r in FX.lookup_as_of(bars, dim, unique=True).collect()}
    # C2's first version covers every earlier day too, and it is the latest listed match.
    assert got == {20241201: 3, 20250110: 3, 20250203: 3}
    alone = dim.where(F.col("company_id") == "C1")
    got = {r["day_key"]: r["company_key"] for r in FX.lookup_as_of(bars, alone).collect()}
    # A day equal to an end date belongs to the next version.
    assert got == {20241201: 1, 20250110: 1, 20250203: 2}


def test_read_feed_keeps_case_distinct_fields(spark, tmp_path):
    # Made-up raw bar files: one with two records, one empty array, one for another day.
    folder = tmp_path / "ohlc" / "year=2025" / "month=04"
    folder.mkdir(parents=True)
    (folder / "crawl_ohlc_2025_04_17.json").write_text('[\n  {"T": "AA", "t": 1744920000000, "c": 1.5},\n  {"T": "BB", "t": 1744920000000}\n]')
    (folder / "crawl_ohlc_2025_04_19.json").write_text("[]")
    (folder / "crawl_ohlc_2025_04_18.json").write_text('[{"T": "CC", "t": 1}]')
    day = files.read_feed_batch(spark, str(tmp_path / "ohlc"), "bars", "2025-04-17").orderBy("position").collect()
    assert [(r["ticker"], r["t"], r["c"]) for r in day] == [("AA", 1744920000000, 1.5), ("BB", 1744920000000, None)]
    assert files.read_feed_batch(spark, str(tmp_path / "ohlc"), "bars", "2025-04-19").count() == 0
    assert files.read_feed_batch(spark, str(tmp_path / "missing"), "bars", "2025-04-19").count() == 0


def test_a_ticker_ends_with_its_next_holder(spark):
    """Made-up history: A vanishes and B takes its ticker; C changes its ticker and takes it back."""
    days = [dt.datetime(2025, month, 1) for month in range(1, 6)]
    rows = [("A", "T1", days[0], None), ("B", "T1", days[2], None), ("C", "T2", days[0], days[1]), ("C", "T3", days[1], days[3]), ("C", "T2", days[3], None)]
    schema = "company_id string, company_ticker string, effective_date timestamp, end_date timestamp"
    found = companies.ticker_history(spark.createDataFrame(rows, schema).withColumn("company_region_name", F.lit("US"))).collect()
    assert {(r["ticker"], r["company_id"], r["held_from"], r["held_until"]) for r in found} == {
        ("T1", "A", days[0], days[2]),
        ("T1", "B", days[2], None),
        ("T2", "C", days[0], days[1]),
        ("T3", "C", days[1], days[3]),
        ("T2", "C", days[3], None),
    }


def test_topic_analyses_read_the_articles_once(spark, smallest):
    for job in (jobs.top_topics, jobs.topic_sentiment_trend):
        plan = job(spark, smallest)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parquet") == 1


def test_counting_distinct_articles_shuffles_no_text(spark, smallest):
    plan = jobs.check_unique(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert "summary" in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and "summary" in line or "functions=[count(1)]" in line and "summary" in line]


def test_raw_files_land_as_batches(spark, tmp_path):
    """Made-up raw files: records with an undeclared field, elements that are no objects, an empty and a broken file."""
    folder = tmp_path / "raw" / "bars" / "year=2025" / "month=04"
    folder.mkdir(parents=True)
    texts = {"17": '[\n {"T": "AA", "t": 5, "c": 1.5, "extra": {"a": [1]}},\n 3, null, "x",\n {"T": "AA", "t": 5}, {"T": "AA", "t": 5}]', "18": "[]", "19": '[{"T": "BB"', "20": '{"results": []}'}
    for day, text in texts.items():
        (folder / f"crawl_bars_2025_04_{day}.json").write_text(text)
    raw, out = str(tmp_path / "raw"), str(tmp_path / "landed")

    def landed(kind):
        rows = files.read_landed_files(spark, out, "bars", kind).orderBy("batch_date", "position").collect()
        return [(r["batch_date"].day, r["ticker"], r["t"], r["record"]) for r in rows]

    files.land_files(spark, raw, "bars", out)
    records = landed("record")
    assert [r[:3] for r in records] == [(17, "AA", 5)] * 3
    assert json.loads(records[0][3]) == {"T": "AA", "t": 5, "c": 1.5, "extra": {"a": [1]}}
    assert [(r[0], r[3]) for r in landed("rejected")] == [(17, "3"), (17, "null"), (17, '"x"'), (19, '[{"T": "BB"'), (20, '{"results": []}')]
    assert [r[0] for r in landed("file")] == [17, 18, 19, 20]

    files.land_files(spark, raw, "bars", out, "2025-04-17")
    assert landed("record") == records
    (folder / "crawl_bars_2025_04_17.json").write_text("[]")
    files.land_files(spark, raw, "bars", out, "2025-04-17")
    assert landed("record") == []
    assert [r[0] for r in landed("file")] == [17, 18, 19, 20]


def test_yearly_equals_quarterly_rolled_up(spark, sf001):
    from marketmart.plans import jobs

    q = jobs.quarterly_ohlc(spark, sf001).groupBy("company_id", F.trunc("period_start", "year").alias("y")).agg(
        F.sum("volume").alias("v"), F.sum("trading_days").alias("d"), F.max("high_price").alias("h")
    )
    y = jobs.yearly_ohlc(spark, sf001).select("company_id", F.col("period_start").alias("y"), F.col("volume").alias("v"),
                                               F.col("trading_days").alias("d"), F.col("high_price").alias("h"))
    assert sorted(map(tuple, q.collect())) == sorted(map(tuple, y.collect()))


def test_connected_components_long_chain(spark):
    from marketmart.analytics.graph import connected_components

    # A made-up 60-node chain (in shuffled order) and a separate triangle.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(59)]
    chain = chain[30:] + chain[:30]
    triangle = [("x1", "x2"), ("x2", "x3"), ("x1", "x3")]
    edges = spark.createDataFrame([(a, b, 1) for a, b in chain + triangle], "a string, b string, weight int")
    labels = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert all(labels[f"n{i:03d}"] == "n000" for i in range(60))
    assert {labels["x1"], labels["x2"], labels["x3"]} == {"x1"}


def test_scd2_merge_months_equals_whole_history(spark, sf001):
    from marketmart.plans.inputs import Warehouse

    staged = Warehouse(spark, sf001).staged_companies.checkpoint()
    whole = D.build_dim_companies(staged)
    early = staged.where(F.col("snapshot_date") < F.lit(dt.date(2024, 9, 1)))
    late = staged.where(F.col("snapshot_date") >= F.lit(dt.date(2024, 9, 1)))
    first = D.scd2_merge_months(None, early, 0).checkpoint()
    offset = int(first.agg(F.max("company_key")).first()[0] or 0)
    both = D.scd2_merge_months(first, late, offset)
    cols = D.DIM_COMPANY_COLUMNS
    assert sorted(tuple(r[c] for c in cols) for r in both.collect()) == sorted(tuple(r[c] for c in cols) for r in whole.collect())


def test_analyses_of_scores_read_no_nested_lists(spark, smallest):
    """The scans behind the mood and label reports leave out the article lists they don't return."""
    for job in (jobs.sentiment_distribution, jobs.market_sentiment):
        plan = job(spark, smallest)._jdf.queryExecution().executedPlan().toString()
        schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
        assert schemas and not any(name in line for line in schemas for name in ("authors", "topics", "ticker_sentiment<"))


def _broadcast_explodes(df) -> int:
    """How many expansions of a date range into days the plan broadcasts."""
    depth, found = None, 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at <= depth:
            depth = None
        if "BroadcastExchange" in line and depth is None:
            depth = at
        found += depth is not None and "Generate explode(sequence" in line
    return found


def test_portfolios_never_broadcast_positions_expanded_to_days(spark, smallest):
    for job in (jobs.portfolio_performance, jobs.portfolio_attribution):
        assert _broadcast_explodes(job(spark, smallest)) == 0


def test_only_repeated_keys_are_sorted_and_shuffled(spark, monkeypatch):
    """Made-up rows: every third key twice.  A tiny bit table marks other keys by chance, too; the result stays exact."""
    rows = [(f"k{i}", version) for i in range(300) for version in ((2, 1) if i % 3 == 0 else (5,))]
    df = spark.createDataFrame(rows, "key string, version int")
    expected = sorted((f"k{i}", 1 if i % 3 == 0 else 5) for i in range(300))
    for bits in (common.REPEAT_BITS, 64, 128):
        monkeypatch.setattr(common, "REPEAT_BITS", bits)
        first = common.keep_first_of_rare_repeats(df, "key", [F.col("version").asc()])
        assert sorted(map(tuple, first.collect())) == expected


def test_articles_that_arrive_once_are_not_shuffled(spark, smallest):
    """One of the two ways that articles take to the winners has no exchange of their text."""
    winners = S.article_winners(spark.read.parquet(f"{smallest}/news_articles.parquet"))
    once = winners._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "summary" in once and "row_number" not in once


def test_models_read_features_that_are_stored_once(spark, smallest):
    for job in (jobs.next_day_direction_model, jobs.topic_clusters):
        plan = job(spark, smallest)._jdf.queryExecution().optimizedPlan().toString()
        assert "row_number" not in plan


def test_portfolios_never_broadcast_bars(spark, smallest):
    """However small the files are, closes meet the trading days by a shuffle; only the days themselves are broadcast."""
    for job in (jobs.portfolio_performance, jobs.portfolio_attribution):
        plan = job(spark, smallest)._jdf.queryExecution().executedPlan().toString()
        closes = [line for line in plan.splitlines() if "Join [ticker" in line and "day_key" in line and "LeftOuter" in line]
        assert closes and all("SortMergeJoin" in line for line in closes)
