"""The warehouse load: two incremental loads equal one load of everything, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketmart.analytics.mart import company_day_mart
from marketmart.operators import dimensions as D
from marketmart.operators import facts as FX
from marketmart.operators import staging as S
from marketmart.plans import warehouse
from marketmart.plans.inputs import Warehouse
from marketmart.plans.warehouse import WAREHOUSE_TABLES, WarehouseStore, load_warehouse
from marketmart.sources.catalog import publish_star_schema
from marketmart.tables import read_table


def _raw(spark, root, cut=None):
    tables = {n: read_table(spark, root, n) for n in ("company_listings", "market_status", "daily_bars", "news_articles")}
    if cut is not None:
        tables["company_listings"] = tables["company_listings"].where(F.col("snapshot_date") < F.lit(cut))
        tables["daily_bars"] = tables["daily_bars"].where(F.col("batch_date") < F.lit(cut))
        tables["news_articles"] = tables["news_articles"].where(F.col("batch_date") < F.lit(cut))
    return tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_loads_equal_one_load(spark, sf001):
    step = tempfile.mkdtemp(prefix="wh-step-")
    whole = tempfile.mkdtemp(prefix="wh-whole-")
    # Bars and news first up to mid-2025, with companies; then everything.
    load_warehouse(spark, _raw(spark, sf001, dt.date(2025, 6, 20)), step)
    first = {r["table_name"]: r["row_count"] for r in load_warehouse(spark, _raw(spark, sf001), step).collect()}
    again = {r["table_name"]: r["row_count"] for r in load_warehouse(spark, _raw(spark, sf001), step).collect()}
    assert first == again
    load_warehouse(spark, _raw(spark, sf001), whole)
    a, b = WarehouseStore(spark, step), WarehouseStore(spark, whole)
    for table in WAREHOUSE_TABLES:
        assert _rows(a.read(table)) == _rows(b.read(table)), table
    assert _rows(a.read("fact_stock_price")) == _rows(Warehouse(spark, sf001).fact_stock_price)
    assert _rows(a.read("dim_news")) == _rows(Warehouse(spark, sf001).dim_news)


@pytest.fixture(scope="module")
def clean_load(spark, smallest):
    """What one undisturbed load of everything gives."""
    root = tempfile.mkdtemp(prefix="wh-clean-")
    load_warehouse(spark, _raw(spark, smallest), root)
    store = WarehouseStore(spark, root)
    return {table: _rows(store.read(table)) for table in WAREHOUSE_TABLES}


class Stop(Exception):
    """Stands for whatever ends a load."""


@pytest.mark.parametrize("step, number", [("record", 1), ("record", 2), ("record", 3), ("write", 2), ("write", 5)])
def test_a_stopped_load_is_repaired_by_running_it_again(spark, smallest, clean_load, monkeypatch, step, number):
    """The second load has new companies, news and bars and stops right behind a log record or before a write."""
    root = tempfile.mkdtemp(prefix="wh-stop-")
    load_warehouse(spark, _raw(spark, smallest, dt.date(2025, 6, 20)), root)
    done = []
    record, write = WarehouseStore.record, warehouse._write

    def stop_after_record(*args, **named):
        record(*args, **named)
        done.append(1)
        if len(done) == number:
            raise Stop

    def stop_before_write(*args, **named):
        done.append(1)
        if len(done) == number:
            raise Stop
        write(*args, **named)

    with monkeypatch.context() as patched:
        if step == "record":
            patched.setattr(WarehouseStore, "record", stop_after_record)
        else:
            patched.setattr(warehouse, "_write", stop_before_write)
        with pytest.raises(Stop):
            load_warehouse(spark, _raw(spark, smallest), root)
    load_warehouse(spark, _raw(spark, smallest), root)
    store = WarehouseStore(spark, root)
    for table in WAREHOUSE_TABLES:
        assert _rows(store.read(table)) == clean_load[table], table


def test_a_late_company_snapshot_is_set_aside(spark, smallest):
    root = tempfile.mkdtemp(prefix="wh-late-")
    raw = _raw(spark, smallest)
    month = F.date_format("snapshot_date", "yyyy-MM")
    load_warehouse(spark, raw | {"company_listings": raw["company_listings"].where(month != "2024-03")}, root)
    before = {table: _rows(WarehouseStore(spark, root).read(table)) for table in WAREHOUSE_TABLES}
    with pytest.warns(UserWarning, match="set aside"):
        load_warehouse(spark, raw, root)
    store = WarehouseStore(spark, root)
    assert {table: _rows(store.read(table)) for table in WAREHOUSE_TABLES} == before
    assert spark.read.parquet(f"{root}/_quarantine/late_company_snapshots").count() > 0


def test_news_and_prices_only_increment(spark, sf001):
    step = tempfile.mkdtemp(prefix="wh-news-")
    full = _raw(spark, sf001)
    partial = dict(full)
    partial["daily_bars"] = full["daily_bars"].where(F.col("batch_date") < F.lit(dt.date(2025, 3, 1)))
    partial["news_articles"] = full["news_articles"].where(F.col("batch_date") < F.lit(dt.date(2025, 3, 1)))
    load_warehouse(spark, partial, step)
    store = WarehouseStore(spark, step)
    company_version = store.current_version("dim_companies")
    sentiment_version = store.current_version("fact_company_sentiment")
    load_warehouse(spark, full, step)
    store = WarehouseStore(spark, step)
    # No new company snapshot: the history and the sentiment version are kept and extended.
    assert store.current_version("dim_companies") == company_version
    assert store.current_version("fact_company_sentiment") == sentiment_version
    assert _rows(store.read("fact_company_sentiment")) == _rows(Warehouse(spark, sf001).fact_company_sentiment)
    assert _rows(store.read("fact_news_topic")) == _rows(Warehouse(spark, sf001).fact_news_topic)
    assert _rows(store.read("fact_stock_price")) == _rows(Warehouse(spark, sf001).fact_stock_price)


def test_star_schema_by_name(spark, smallest):
    """Keys lead from facts to their dimension rows, the mart equals joins on ids, and a reset can be loaded again."""
    root = tempfile.mkdtemp(prefix="wh-star-")
    load_warehouse(spark, _raw(spark, smallest), root)
    store = WarehouseStore(spark, root)
    assert publish_star_schema(store, "star_test") == WAREHOUSE_TABLES
    companies, news = spark.table("star_test.dim_companies"), spark.table("star_test.dim_news")
    for fact in ("fact_stock_price", "fact_company_sentiment"):
        rows = spark.table(f"star_test.{fact}")
        assert rows.join(companies, ["company_key", "company_id", "effective_date"]).count() == rows.count() > 0
    for fact in ("fact_company_sentiment", "fact_news_topic"):
        rows = spark.table(f"star_test.{fact}")
        assert rows.join(news, ["news_key", "news_id"]).count() == rows.count() > 0

    days: dict[tuple, list] = {}
    topics: dict[str, list[str]] = {}
    for r in Warehouse(spark, smallest).fact_news_topic.collect():
        topics.setdefault(r["news_id"], []).append(r["topic_name"])
    for r in Warehouse(spark, smallest).fact_company_sentiment.collect():
        days.setdefault((r["company_id"], r["day_key"]), []).append(r)
    prices = {(r["company_id"], r["day_key"]): (r["close_price"], r["volume"]) for r in Warehouse(spark, smallest).fact_stock_price.collect()}
    found = {(r["company_id"], r["day_key"]): r for r in company_day_mart(spark, "star_test").collect()}
    assert found.keys() == days.keys() | prices.keys()
    for key, row in found.items():
        mentions = days.get(key, [])
        carried = [t for m in mentions for t in topics.get(m["news_id"], [])]
        assert (row["close_price"], row["volume"]) == prices.get(key, (None, None))
        assert row["mentions"] == len(mentions)
        assert row["top_topic"] == min(carried, key=lambda t: (-carried.count(t), t), default=None)
        if mentions:
            assert row["mean_sentiment"] == pytest.approx(sum(m["sentiment_score"] for m in mentions) / len(mentions))

    before = {table: _rows(store.read(table)) for table in WAREHOUSE_TABLES}
    warehouse.reset_facts(store)
    publish_star_schema(store, "star_test")
    kept = {table for table in WAREHOUSE_TABLES if spark.table(f"star_test.{table}").count()}
    assert kept == {"dim_date", "dim_companies"}
    load_warehouse(spark, _raw(spark, smallest), root)
    store = WarehouseStore(spark, root)
    assert {table: _rows(store.read(table)) for table in WAREHOUSE_TABLES} == before


def test_company_months_are_corrected_as_snapshots_arrive(spark, smallest):
    """Each month leaves the facts that a full load would give, reports exactly the differences, and keeps the rest."""
    raw = _raw(spark, smallest)
    days = sorted(r[0] for r in raw["company_listings"].select("snapshot_date").distinct().collect())
    days = [*days[:2], *[d for d in days if (d.year, d.month) == (2024, 6)], days[-1]]  # June has two snapshots
    raw["company_listings"] = raw["company_listings"].where(F.col("snapshot_date").isin(days)).checkpoint()
    root = tempfile.mkdtemp(prefix="wh-restate-")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in warehouse.restate_company_facts(spark, raw, root).collect()}

    bars, mentions = S.stage_bars(raw["daily_bars"]).cache(), S.explode_mentions(S.article_winners(raw["news_articles"])).cache()
    staged, expected, before = S.stage_companies(raw["company_listings"], raw["market_status"]).cache(), {}, None
    for day in sorted({r[0] for r in staged.select("snapshot_date").collect()}):
        versions = D.company_versions(staged.where(F.col("snapshot_date") <= F.lit(day)))
        now = {
            "fact_stock_price": {(r["company_id"], r["day_key"]): r for r in FX.build_fact_stock_price(bars, versions).collect()},
            "fact_company_sentiment": {(r["company_id"], r["news_id"]): r for r in FX.build_fact_company_sentiment(mentions, None, versions).collect()},
        }
        for table in now if before else ():
            old, new = before[table], now[table]
            for key in old.keys() | new.keys():
                if old.get(key) != new.get(key):
                    kind = 0 if key not in old else 1 if key not in new else 2
                    # An article's day never changes, so both rows are in one month.
                    month = dt.datetime.strptime(str((old.get(key) or new[key])["day_key"])[:6], "%Y%m").date()
                    expected.setdefault((day, table, key[0], month), [0, 0, 0])[kind] += 1
        before = now
    assert found == {unit: tuple(counts) for unit, counts in expected.items()}
    assert len(found) > 0

    store = WarehouseStore(spark, root)
    for table, rows in before.items():
        assert _rows(store.read(table)) == sorted(map(tuple, rows.values()), key=repr)
        written = store.version_rows(table).where(F.col("load").isin(store.latest(table)["restated"]))
        units = {(r["company_id"], r["day_key"] // 100) for r in written.select("company_id", "day_key").distinct().collect()}
        assert units <= {(company, int(f"{month:%Y%m}")) for _, name, company, month in found if name == table}


def test_company_months_are_applied_together(spark, smallest):
    """The number of Spark jobs does not grow with the months, each month is a load, and loading them again changes nothing."""
    raw, root = _raw(spark, smallest), tempfile.mkdtemp(prefix="wh-months-")
    months = S.stage_companies(raw["company_listings"], raw["market_status"]).select("snapshot_date").distinct().count()
    assert months > 20
    spark.sparkContext.setJobGroup(root, "restate")
    warehouse.restate_company_facts(spark, raw, root)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))
    spark.sparkContext.setJobGroup("after", "")
    assert 0 < jobs < 12 * months
    store = WarehouseStore(spark, root)
    assert store.log().count() == months
    loads = store.loads("fact_stock_price")
    assert _rows(warehouse.load_table(spark, raw, root, "fact_stock_price")) == _rows(store.read("fact_stock_price"))
    assert WarehouseStore(spark, root).loads("fact_stock_price") == loads


def test_company_keys_last(spark, smallest):
    """A second snapshot of a month undoes versions of the first; no key changes its version or is given again."""
    raw = _raw(spark, smallest)
    root = tempfile.mkdtemp(prefix="wh-keys-")
    issued = {}
    for cut in (dt.date(2024, 6, 10), dt.date(2024, 7, 1), dt.date(2024, 9, 1)):
        store = WarehouseStore(spark, root)
        warehouse.load_companies(store, raw["company_listings"].where(F.col("snapshot_date") < F.lit(cut)), raw["market_status"])
        store.commit()
        rows = store.version_rows("dim_companies").collect()
        keys = {r["company_key"]: (r["company_id"], r["company_region_name"], r["effective_date"]) for r in rows}
        assert len(keys) == len(rows)
        assert issued.items() <= keys.items()
        issued = keys
        versions = D.company_versions(S.stage_companies(raw["company_listings"].where(F.col("snapshot_date") < F.lit(cut)), raw["market_status"]))
        assert _rows(store.read("dim_companies").drop("company_key")) == _rows(versions)
    assert any(r["withdrawn"] for r in rows)


def test_only_the_ids_of_articles_are_sorted_to_number_them(spark, smallest, monkeypatch):
    """Articles are wide, so a load neither sorts nor stores them whole before it writes them."""
    numbered, number = [], warehouse.assign_keys
    monkeypatch.setattr(warehouse, "assign_keys", lambda df, *args: numbered.append(df.columns) or number(df, *args))
    rows = warehouse.load_table(spark, _raw(spark, smallest), tempfile.mkdtemp(prefix="wh-ids-"), "dim_news").collect()
    assert numbered == [["update_at", "news_id"]]
    ordered = sorted(rows, key=lambda r: (r["update_at"], r["news_id"]))
    assert [r["news_key"] for r in ordered] == list(range(1, len(rows) + 1))


def test_many_loads_are_merged(spark, smallest):
    raw, root = _raw(spark, smallest), tempfile.mkdtemp(prefix="wh-merge-")
    for cut in (dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)):
        part = {name: rows.where(F.col("batch_date") < F.lit(cut)) if "batch_date" in rows.columns else rows for name, rows in raw.items()}
        load_warehouse(spark, part, root)
    store = WarehouseStore(spark, root)
    before, counts = {table: _rows(store.read(table, keys=True)) for table in WAREHOUSE_TABLES}, _rows(warehouse.load_counts(store))
    assert len(store.loads("fact_stock_price")) == 3
    load_warehouse(spark, part, root, most_loads=2)
    merged = WarehouseStore(spark, root)
    assert {len(merged.loads(table)) for table in WAREHOUSE_TABLES} == {0, 1}
    assert {table: _rows(merged.read(table, keys=True)) for table in WAREHOUSE_TABLES} == before
    assert _rows(warehouse.load_counts(merged)) == counts
    assert {table: _rows(store.read(table, keys=True)) for table in WAREHOUSE_TABLES} == before  # an open reader sees no change
