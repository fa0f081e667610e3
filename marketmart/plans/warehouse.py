"""The published warehouse: six tables loaded in order, incrementally, and published together.

Layout under the warehouse root::

    _commits/                                       one record for each load, naming the folders of all tables
    dim_date/v=<version>/
    dim_companies/v=<version>/                      versions that a newer snapshot undid are flagged ``withdrawn``
    dim_news/v=<version>/load=<load>/
    mentions/v=<version>/load=<load>/               tickers mentioned by loaded articles, with or without a company
    fact_company_sentiment/v=<version>/load=<load>/year=YYYY/
    fact_news_topic/v=<version>/load=<load>/year=YYYY/
    fact_stock_price/v=<version>/load=<load>/year=YYYY/   rows set aside flagged ``quarantined``
    _restated/<table>/v=<version>/restated_by=<load>/     company months whose facts in earlier loads no longer hold
    _quarantine/<table>/v=<version>/...             rows set aside by the other tables

How each table grows:

* The calendar and the company history are small and are rebuilt whole, into
  a new version folder, when their input changes.  A company version keeps the
  key it was once given, also while a newer snapshot of the same month undoes it.
  A company snapshot older than the latest loaded month comes too late for the
  history: its rows are set aside and the load carries on without it.
* News is insert-only: a load reads only the raw rows of delivery days not
  loaded yet (a pushed-down ``batch_date`` filter), keeps the articles whose
  content id the dimension does not hold, and writes them with their mentions
  and facts to a folder of its own.
* New bars can correct old ones.  A load builds the facts of the months its bars
  fall in (a pushed-down range on ``t``), compares them with the stored ones, and
  writes the company months that differ.
* A new company snapshot can change which company a ticker means on any day.
  Comparing the days on which each company held each ticker tells which companies
  it may touch.  Their facts are built again, compared, and written where a
  company month differs; all other company months stay as they are.

No file changes once it is written, and nothing counts before the load's record
names it.  So a reader sees either all of a load or nothing, and a load that
stopped anywhere is repeated by running it again.  A table with many loads is
merged into one folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import warnings
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.functions import columns as C
from marketmart.operators import dimensions as D
from marketmart.operators import facts as FX
from marketmart.operators import staging as S
from marketmart.operators.common import distinct_keys, restrict_to_keys, split_matched
from marketmart.operators.keys import assign_keys
from marketmart.plans.inputs import DEFAULT_CALENDAR_START
from marketmart.session import stored
from marketmart.tables import read_table

WAREHOUSE_TABLES = [
    "dim_date",
    "dim_companies",
    "dim_news",
    "fact_stock_price",
    "fact_company_sentiment",
    "fact_news_topic",
]

TABLE_COLUMNS = {
    "dim_date": S.CALENDAR_COLUMNS,
    "dim_companies": D.DIM_COMPANY_COLUMNS,
    "dim_news": D.DIM_NEWS_COLUMNS,
    "fact_stock_price": FX.FACT_STOCK_PRICE_COLUMNS,
    "fact_company_sentiment": FX.FACT_COMPANY_SENTIMENT_COLUMNS,
    "fact_news_topic": FX.FACT_NEWS_TOPIC_COLUMNS,
}

# Keys of the dimension rows that stored facts belong to.
STORED_KEYS = {
    "fact_stock_price": ["company_key"],
    "fact_company_sentiment": ["company_key", "news_key"],
    "fact_news_topic": ["news_key"],
}

# Tables with rows that do not count: a flag tells which.
FLAGS = {"fact_stock_price": "quarantined", "dim_companies": "withdrawn"}

MOST_LOADS = 40  # a table with more is merged

TABLE_STATE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("batches", T.ArrayType(T.StringType())),
        T.StructField("loads", T.ArrayType(T.StringType())),
        T.StructField("restated", T.ArrayType(T.StringType())),
        T.StructField("companies", T.StringType()),
    ]
)
LOG_SCHEMA = T.StructType([T.StructField("tables", T.ArrayType(TABLE_STATE)), T.StructField("loaded_at", T.TimestampType())])


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _quoted(names: Collection[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


class WarehouseStore:
    """The state of all tables under one root folder, as of the last load when it is first asked for.

    Loads note what they wrote with ``record`` and publish it with ``commit``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest = None
        self._noted = False
        self._closed = []
        self._touched = {}

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def log(self) -> DataFrame:
        """The records of all loads (empty when nothing was loaded yet)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:
            if _missing(exc):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def _records(self) -> dict:
        if self._latest is None:
            last = self.log().agg(F.max_by("tables", "loaded_at")).first()[0]
            self._latest = {state["table_name"]: state.asDict() for state in last or []}
        return self._latest

    def latest(self, table: str) -> dict | None:
        return self._records().get(table)

    def loaded(self, table: str) -> set[str]:
        record = self.latest(table)
        return set(record["batches"]) if record is not None else set()

    def path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def quarantine_path(self, table: str, version: str) -> str:
        return f"{self.root}/_quarantine/{table}/v={version}"

    def restated_path(self, table: str, version: str) -> str:
        return f"{self.root}/_restated/{table}/v={version}"

    def current_version(self, table: str) -> str | None:
        record = self.latest(table)
        return record["version"] if record is not None else None

    def version_rows(self, table: str, version: str | None = None) -> DataFrame:
        """All stored rows of a version, whether they still hold or not."""
        version = version or self.current_version(table)
        if version is None:
            raise LookupError(f"{table} has not been loaded")
        return self.spark.read.parquet(self.path(table, version))

    def loads(self, table: str) -> list[str]:
        """The load folders that make up the current version (none for tables without them)."""
        record = self.latest(table)
        return list(record["loads"]) if record is not None else []

    def next_load(self, table: str, batches: Collection[str]) -> str:
        """A name that sorts behind those of the table's loads; running a stopped load again gives the same one."""
        number = max((int(name.split("-")[0]) for name in self.loads(table)), default=0) + 1
        return f"{number:06d}-{hashlib.sha256(','.join(sorted(batches)).encode()).hexdigest()[:8]}"

    def _holds(self, table: str) -> str:
        """The condition, as SQL, for rows of recorded loads that no later load replaced."""
        record, conditions = self.latest(table), ["true"]
        if record["loads"]:
            conditions.append(f"load IN ({_quoted(record['loads'])})")
        if record["restated"]:
            conditions.append(
                f"NOT EXISTS (SELECT 1 FROM parquet.`{self.restated_path(table, record['version'])}` WHERE restated_by IN ({_quoted(record['restated'])})"
                " AND restated_company = company_id AND restated_month = day_key DIV 100 AND restated_by > load)"
            )
        return " AND ".join(conditions)

    def in_force(self, table: str) -> str:
        """The condition, as SQL, that picks a table's loaded rows from the files of its current version."""
        return self._holds(table) + (f" AND NOT {FLAGS[table]}" if table in FLAGS else "")

    def held_rows(self, table: str) -> DataFrame:
        """The current rows with all stored columns, flagged ones included."""
        return self.version_rows(table).where(self._holds(table))

    def read(self, table: str, keys: bool = False) -> DataFrame:
        """A table's loaded rows; with ``keys``, facts have those of their dimension rows too."""
        rows = self.version_rows(table).where(self.in_force(table))
        return rows.select(*TABLE_COLUMNS[table], *(STORED_KEYS.get(table, []) if keys else []))

    def quarantined(self, table: str) -> DataFrame | None:
        """The rows set aside by the loads of a table without a flag for them, if there are any."""
        try:
            rows = self.spark.read.parquet(self.quarantine_path(table, self.current_version(table)))
        except Exception as exc:
            if _missing(exc):
                return None
            raise
        return rows.where(F.col("load").isin(self.loads(table))) if self.loads(table) else rows

    def count_quarantined(self, table: str) -> int:
        if FLAGS.get(table) == "quarantined":
            return self.held_rows(table).where("quarantined").count()
        rows = self.quarantined(table)
        return rows.count() if rows is not None else 0

    def touched_since(self, version: str) -> tuple[DataFrame, DataFrame] | None:
        """``touched_companies`` of the company history since ``version``; None if there are none."""
        change = version, self.current_version("dim_companies")
        if change not in self._touched:
            before = self.version_rows("dim_companies", version).where("NOT withdrawn")
            touched = touched_companies(before, self.read("dim_companies"))
            self._touched[change] = None if touched[0].isEmpty() else touched
        return self._touched[change]

    def record(
        self,
        table: str,
        version: str,
        batches: Collection[str],
        loads: Collection[str] = (),
        restated: Collection[str] = (),
        companies: str | None = None,
    ) -> None:
        """Note the state of a table, after its data is written.

        ``loads`` names its load folders and ``restated`` those that replaced company months of earlier ones;
        ``companies`` is the version of the company history that its rows refer to.
        """
        self._records()[table] = dict(zip(TABLE_STATE.names, (table, version, sorted(batches), list(loads), list(restated), companies)))
        self._noted = True

    def close_load(self) -> None:
        """End a load: what is noted from now on belongs to the next one.  ``commit`` publishes both."""
        if self._noted:
            self._closed.append([tuple(state.values()) for state in self._records().values()])
            self._noted = False

    def commit(self) -> None:
        """Publish all noted states, with one record for each load."""
        self.close_load()
        if self._closed:
            now = dt.datetime.now()
            rows = [(states, now + dt.timedelta(microseconds=k)) for k, states in enumerate(self._closed)]
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
            self._closed = []


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _dates(df: DataFrame, col: str) -> set[str]:
    """Distinct dates of a column as ISO strings (one per batch: bounded by the time span)."""
    return {r[0].isoformat() for r in df.select(col).distinct().collect() if r[0] is not None}


def _as_dates(batches: set[str]) -> list[dt.date]:
    return [dt.date.fromisoformat(d) for d in sorted(batches)]


def _year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", (F.col("day_key") / 10000).cast("int"))


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _write_facts(facts: DataFrame, store: WarehouseStore, table: str, version: str, load: str) -> None:
    # Facts come from a shuffle with few, even partitions, so each year gets few files without another one.
    _write(_year(facts), f"{store.path(table, version)}/load={load}", ["year"])


def refresh_warehouse(
    spark: SparkSession, raw_root: str, warehouse_root: str, calendar_start: str = DEFAULT_CALENDAR_START
) -> DataFrame:
    """Load the raw tables under ``raw_root`` into the warehouse; returns row counts per table."""
    return load_warehouse(spark, raw_tables(spark, raw_root), warehouse_root, calendar_start)


def raw_tables(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The raw tables that the warehouse is loaded from."""
    return {
        name: read_table(spark, raw_root, name)
        for name in ("company_listings", "market_status", "daily_bars", "news_articles")
    }


def load_table(spark: SparkSession, raw: dict[str, DataFrame], warehouse_root: str, table: str) -> DataFrame:
    """Load what is new for one dimension or fact table, and for the dimensions it needs; returns its rows as stored."""
    store = WarehouseStore(spark, warehouse_root)
    if table in ("dim_companies", "fact_stock_price", "fact_company_sentiment"):
        load_companies(store, raw["company_listings"], raw["market_status"])
    if table == "fact_stock_price":
        load_prices(store, raw["daily_bars"])
    elif table != "dim_companies":
        load_news(store, raw["news_articles"], {table} - {"dim_news"})
    store.commit()
    return store.read(table)


def reset_facts(store: WarehouseStore) -> None:
    """Empty the facts and the news dimension; the next load fills them again.

    The calendar and the company history stay.  Earlier versions keep their files.
    """
    for table in ("fact_stock_price", "fact_company_sentiment", "fact_news_topic", "mentions", "dim_news"):
        version, load = new_version(), store.next_load(table, [])
        empty = store.version_rows(table).where("false").drop("load", "year").coalesce(1)
        _write(empty, f"{store.path(table, version)}/load={load}" + ("/year=1" if table.startswith("fact") else ""))
        store.record(table, version, [], [load], companies=store.latest(table)["companies"])
    store.commit()


def load_warehouse(
    spark: SparkSession, raw: dict[str, DataFrame], warehouse_root: str, calendar_start: str = DEFAULT_CALENDAR_START, most_loads: int = MOST_LOADS
) -> DataFrame:
    """Load calendar, company history, news and the three facts, dimensions first, loading
    only what no earlier load holds.

    Returns one row per table: table_name, row_count, quarantined.
    """
    store = WarehouseStore(spark, warehouse_root)

    # Calendar: one batch, its start date.
    if calendar_start not in store.loaded("dim_date"):
        version = new_version()
        _write(S.build_calendar(spark, calendar_start), store.path("dim_date", version))
        store.record("dim_date", version, {calendar_start})

    load_companies(store, raw["company_listings"], raw["market_status"])
    load_news(store, raw["news_articles"])
    load_prices(store, raw["daily_bars"])
    merge_loads(store, most_loads)
    store.commit()
    return load_counts(store)


def merge_loads(store: WarehouseStore, most: int) -> None:
    """Write the current rows of each table with more than ``most`` loads to one folder of a new version."""
    for table in ("dim_news", "mentions", "fact_company_sentiment", "fact_news_topic", "fact_stock_price"):
        record = store.latest(table)
        if record is None or len(record["loads"]) <= most:
            continue
        version, load = new_version(), store.next_load(table, record["batches"])
        rows, rejects = store.held_rows(table).drop("load"), store.quarantined(table)
        _write(rows, f"{store.path(table, version)}/load={load}", ["year"] if "year" in rows.columns else None)
        if rejects is not None:
            _write(rejects.drop("load"), f"{store.quarantine_path(table, version)}/load={load}")
        store.record(table, version, record["batches"], [load], companies=record["companies"])


# --------------------------------------------------------------------------- companies


def load_companies(store: WarehouseStore, listings: DataFrame, markets: DataFrame) -> None:
    """Rebuild the company history when new monthly snapshots arrived."""
    snapshots = _dates(S.latest_snapshot_per_month(listings).select("snapshot_date"), "snapshot_date")
    done = store.loaded("dim_companies")
    late = {day for day in snapshots - done if done and day < max(done)}
    if late:
        warnings.warn(f"company snapshots set aside, older than the latest loaded {max(done)}: {sorted(late)}", stacklevel=2)
        aside = listings.where(F.col("snapshot_date").isin(*_as_dates(late)))
        _write(aside, f"{store.root}/_quarantine/late_company_snapshots")
        listings = listings.where(~F.coalesce(F.col("snapshot_date").isin(*_as_dates(late)), F.lit(False)))
    if snapshots - done - late:
        store_companies(store, S.stage_companies(listings, markets).checkpoint(), snapshots - late)


def store_companies(store: WarehouseStore, staged: DataFrame, snapshots: set[str]) -> None:
    """Store the history of all staged months as a new version."""
    version = new_version()
    _write(D.quarantine_companies(staged)[1], store.quarantine_path("dim_companies", version))
    _write(_with_lasting_keys(store, D.company_versions(staged).checkpoint()), store.path("dim_companies", version))
    store.record("dim_companies", version, snapshots)


def _with_lasting_keys(store: WarehouseStore, versions: DataFrame) -> DataFrame:
    """Company versions with the keys they were given by earlier loads; only new ones get new keys.

    Versions that are no longer part of the history stay, flagged, so that their keys are never given away.
    """
    order = ["effective_date", "company_id", "company_region_name"]
    columns = [*D.DIM_COMPANY_COLUMNS, F.lit(False).alias("withdrawn")]
    if store.current_version("dim_companies") is None:
        return assign_keys(versions, order, "company_key").select(columns)
    issued = store.version_rows("dim_companies")
    offset = issued.agg(F.max("company_key")).first()[0] or 0
    known, new = split_matched(versions.join(issued.select(*order, "company_key"), order, "left"), "company_key")
    new = assign_keys(new.drop("company_key"), order, "company_key", offset)
    gone = issued.join(versions, order, "left_anti").withColumn("withdrawn", F.lit(True))
    return known.select(columns).unionByName(new.select(columns)).unionByName(gone)


def touched_companies(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The companies whose facts may differ between two states of the history, and all tickers they ever held.

    A ticker can mean another company version on some day only if the versions holding it, or their days, differ.
    """
    spans = [
        FX.company_validity(dim).select(
            F.col("_ticker").alias("ticker"), "company_id", "company_key", "company_is_delisted", "effective_date", "_valid_from", "_valid_to"
        )
        for dim in (before, after)
    ]
    changed = spans[0].subtract(spans[1]).union(spans[1].subtract(spans[0]))
    held = distinct_keys(spans[0].union(spans[1]), ["ticker", "company_id"])
    companies = distinct_keys(restrict_to_keys(held, changed, ["ticker"]), ["company_id"]).checkpoint()
    return companies, distinct_keys(restrict_to_keys(held, companies, ["company_id"]), ["ticker"])


def _follow_companies(store: WarehouseStore, table: str, facts: Callable[[DataFrame], DataFrame]) -> None:
    """Correct a fact table for what changed in the company history since it was built.

    ``facts`` builds the facts of the tickers it is given.
    """
    record, companies = store.latest(table), store.current_version("dim_companies")
    if record is None or record["companies"] == companies:
        return
    since = store.touched_since(record["companies"])
    if since:
        touched, tickers = since
        fresh = restrict_to_keys(facts(tickers), touched, ["company_id"])
        _replace_differing(store, table, fresh, restrict_to_keys(store.held_rows(table), touched, ["company_id"]), record["batches"])
    record = store.latest(table)
    store.record(table, record["version"], record["batches"], record["loads"], record["restated"], companies)


def _stored_columns(table: str) -> list[str]:
    return [*TABLE_COLUMNS[table], *STORED_KEYS[table], *([FLAGS[table]] if table in FLAGS else [])]


def _month_digests(facts: DataFrame, table: str, name: str, *by: str) -> DataFrame:
    """A digest of the facts of each company month (and ``by``); equal sets of rows have equal sums of digests."""
    digests = F.struct(F.count("*"), F.sum(F.xxhash64(*_stored_columns(table)).cast("decimal(38,0)")))
    month = F.expr("day_key DIV 100").cast("int")
    return facts.groupBy(*by, F.col("company_id").alias("restated_company"), month.alias("restated_month")).agg(digests.alias(name))


def _replace_differing(store: WarehouseStore, table: str, fresh: DataFrame, stored: DataFrame, batches: Collection[str]) -> None:
    """Write the company months in which ``fresh`` facts differ from the ``stored`` ones, and note which they are."""
    record, month = store.latest(table), F.expr("day_key DIV 100").cast("int")
    fresh = fresh.select(_stored_columns(table)).checkpoint()
    both = _month_digests(fresh, table, "fresh").join(_month_digests(stored, table, "stored"), ["restated_company", "restated_month"], "full")
    load = store.next_load(table, batches)
    path = f"{store.restated_path(table, record['version'])}/restated_by={load}"
    as_of = F.lit(max(store.loaded("dim_companies"))).cast("date").alias("snapshot_date")
    _write(both.where("NOT fresh <=> stored").select("restated_company", "restated_month", as_of).coalesce(1), path)
    differing = store.spark.read.parquet(path)
    if differing.isEmpty():
        return
    same_unit = (F.col("company_id") == F.col("restated_company")) & (month == F.col("restated_month"))
    _write_facts(fresh.join(differing, same_unit, "left_semi"), store, table, record["version"], load)
    store.record(table, record["version"], record["batches"], [*record["loads"], load], [*record["restated"], load], record["companies"])


def restated_facts(store: WarehouseStore, table: str, key: str) -> DataFrame:
    """What each correction changed, per company month: facts added, removed, and changed under the same ``key``.

    Returns snapshot_date (the latest company snapshot at that time), fact_table, company_id, month_start, added,
    removed and changed.
    """
    record = store.latest(table)
    unit = ["restated_company", "restated_month"]
    # Before a correction, a company month had what was written since the correction before it.
    since = F.coalesce(F.lag("restated_by").over(Window.partitionBy(*unit).orderBy("restated_by")), F.lit(""))
    schema = "restated_company string, restated_month int, snapshot_date date, restated_by string"
    restated = store.spark.read.schema(schema).parquet(store.restated_path(table, record["version"]))
    restated = restated.where(F.col("restated_by").isin(record["restated"]))
    restated = restated.withColumn("since", since)
    rows = store.version_rows(table).where(F.col("load").isin(record["loads"])).where(f"NOT {FLAGS[table]}" if table in FLAGS else "true")
    rows = rows.select(*dict.fromkeys(["company_id", "day_key", key, "load"]), F.xxhash64(*TABLE_COLUMNS[table]).alias("digest"))
    in_unit = (F.col("company_id") == F.col("restated_company")) & (F.expr("day_key DIV 100") == F.col("restated_month"))
    sides = rows.join(restated, in_unit & F.col("load").between(F.col("since"), F.col("restated_by")))
    after = F.col("load") == F.col("restated_by")
    facts = sides.groupBy("snapshot_date", *unit, key).agg(
        F.max(F.when(~after, F.col("digest"))).alias("old"), F.max(F.when(after, F.col("digest"))).alias("new")
    )
    counts = {"added": "old IS NULL", "removed": "new IS NULL", "changed": "old != new"}
    report = facts.groupBy("snapshot_date", *unit).agg(*(F.count_if(F.expr(condition)).alias(name) for name, condition in counts.items()))
    month_start = F.to_date(F.col("restated_month").cast("string"), "yyyyMM")
    return report.where("added + removed + changed > 0").select(
        "snapshot_date", F.lit(table).alias("fact_table"), F.col("restated_company").alias("company_id"), month_start.alias("month_start"), *counts
    )


def restate_company_facts(spark: SparkSession, raw: dict[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Load all bars and articles with the first company month, then apply the later months in order.

    Each month is one load: it corrects the facts it affects and is published with them.  Returns ``restated_facts``.
    """
    store = WarehouseStore(spark, warehouse_root)
    staged = S.stage_companies(raw["company_listings"], raw["market_status"]).checkpoint()
    months = sorted(_dates(staged, "snapshot_date"))
    store_companies(store, staged.where(F.col("snapshot_date") == F.lit(months[0]).cast("date")), {months[0]})
    load_news(store, raw["news_articles"], ["fact_company_sentiment"])
    load_prices(store, raw["daily_bars"])
    store.close_load()
    apply_months(store, staged, months, raw["daily_bars"])
    store.commit()
    return restated_facts(store, "fact_stock_price", "day_key").unionByName(restated_facts(store, "fact_company_sentiment", "news_id"))


def apply_months(store: WarehouseStore, staged: DataFrame, months: list[str], bars: DataFrame) -> None:
    """Apply all company months after the first, which is loaded, as one load each.

    The months do not wait for each other.  A version that starts in a month is the same in all later
    ones, but for its end, so the final history tells how it stood after each month.  Facts are
    built for every month in which a company's tickers may have changed their meaning, all in the same jobs.
    """
    spark, first = store.spark, F.lit(months[0]).cast("date")
    versions = {day: new_version() for day in months[1:]}
    steps = spark.createDataFrame([(day, versions.get(day)) for day in months], "as_of string, v string")
    steps = F.broadcast(steps.withColumn("as_of", F.col("as_of").cast("date")))
    final = stored(_with_lasting_keys(store, D.company_versions(staged).checkpoint()), "company_history")
    starts, ends = F.to_date("effective_date"), F.to_date("end_date")
    history = final.join(steps, starts <= F.col("as_of")).withColumn("end_date", F.when(ends <= F.col("as_of"), F.col("end_date")))
    history = history.withColumn("is_current", F.col("end_date").isNull())
    rejected = D.quarantine_companies(staged)[1].join(steps, F.col("snapshot_date") <= F.col("as_of"))
    for rows, folder in ((history, "dim_companies"), (rejected, "_quarantine/dim_companies")):
        rows.where("v IS NOT NULL").drop("as_of").repartition("v").write.mode("append").partitionBy("v").parquet(f"{store.root}/{folder}")

    # A ticker can change its meaning in the months in which a version holding it starts or ends.
    held = distinct_keys(final, ["company_ticker", "company_id"])
    turns = final.select("company_ticker", F.explode(F.array(starts, ends)).alias("as_of")).where(F.col("as_of") > first)
    touched = distinct_keys(held.join(turns, "company_ticker"), ["company_id", "as_of"])
    touched = stored(touched.union(touched.select("company_id", first)).distinct(), "touched_companies")
    tickers = distinct_keys(held.join(touched, "company_id").withColumnRenamed("company_ticker", "ticker"), ["ticker", "as_of"])

    # Companies and tickers of different months must not meet, so their names start with the month.
    def dated(name: str) -> Column:
        return F.concat(F.col("as_of").cast("string"), F.col(name))

    companies = history.withColumns({name: dated(name) for name in ("company_id", "company_ticker")})

    def in_each_month(rows: DataFrame) -> DataFrame:
        return rows.join(tickers, "ticker").withColumn("ticker", dated("ticker")).drop("as_of")

    facts = {
        "fact_company_sentiment": FX.build_fact_company_sentiment_with_rejects(in_each_month(store.held_rows("mentions")), None, companies)[0],
        "fact_stock_price": _price_facts(in_each_month(S.stage_bars(restrict_to_keys(bars, tickers, ["ticker"]))), companies),
    }
    corrections = {table: _corrections(table, rows, touched) for table, rows in facts.items()}
    changed = {table: _dates(differing, "snapshot_date") for table, (_, differing) in corrections.items()}
    names = {table: [] for table in facts}
    for k, day in enumerate(months[1:], 2):
        store.record("dim_companies", versions[day], months[:k])
        for table in facts:
            record, load = store.latest(table), []
            if day in changed[table]:
                load = [store.next_load(table, record["batches"])]
                names[table].append((day, *load))
            loads, restated = [*record["loads"], *load], [*record["restated"], *load]
            store.record(table, record["version"], record["batches"], loads, restated, versions[day])
        store.close_load()
    for table, (fresh, differing) in corrections.items():
        _write_corrections(store, table, fresh, differing, names[table])


def _corrections(table: str, facts: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The facts of ``touched`` companies after each month, and the company months that differ from the state before.

    The ids of companies in ``facts`` start with the month.
    """
    undated = {"as_of": F.substring("company_id", 1, 10).cast("date"), "company_id": F.expr("substring(company_id, 11)")}
    fresh = facts.select(_stored_columns(table)).withColumns(undated)
    fresh = stored(restrict_to_keys(fresh, touched, ["company_id", "as_of"]), "facts_by_month")
    digests = _month_digests(fresh, table, "digest", "as_of")
    # A company month may also be without facts after some months.
    states = distinct_keys(digests, ["restated_company", "restated_month"]).join(
        touched.withColumnRenamed("company_id", "restated_company"), "restated_company"
    )
    states = states.join(digests, ["restated_company", "restated_month", "as_of"], "left")
    w = Window.partitionBy("restated_company", "restated_month").orderBy("as_of")
    states = states.withColumn("before", F.lag("digest").over(w)).withColumn("first", F.row_number().over(w) == 1)
    differing = states.where("NOT first AND NOT digest <=> before")
    return fresh, stored(differing.select("restated_company", "restated_month", F.col("as_of").alias("snapshot_date")), "differing")


def _write_corrections(store: WarehouseStore, table: str, fresh: DataFrame, differing: DataFrame, names: list[tuple[str, str]]) -> None:
    """Write the ``differing`` company months, each to the load that ``names`` gives for its month."""
    loads = store.spark.createDataFrame(names, "day string, load string").select(F.col("day").cast("date").alias("snapshot_date"), "load")
    differing, version = differing.join(F.broadcast(loads), "snapshot_date"), store.latest(table)["version"]
    units = differing.withColumnRenamed("load", "restated_by").repartition("restated_by")
    units.write.mode("append").partitionBy("restated_by").parquet(store.restated_path(table, version))
    same_unit = (
        (F.col("company_id") == F.col("restated_company"))
        & (F.expr("day_key DIV 100") == F.col("restated_month"))
        & (F.col("as_of") == F.col("snapshot_date"))
    )
    rows = _year(fresh.join(differing, same_unit).select(*_stored_columns(table), "load"))
    rows.hint("rebalance", "load", "year").write.mode("append").partitionBy("load", "year").parquet(store.path(table, version))


# --------------------------------------------------------------------------- news


def load_news(store: WarehouseStore, news: DataFrame, facts: Collection[str] = ("fact_company_sentiment", "fact_news_topic")) -> None:
    """Insert unseen articles, then bring the mention and topic facts up to the same batches.

    Facts that stood level with the dimension only get the new articles.  Others are built from every loaded batch.
    """
    if "fact_company_sentiment" in facts:
        correct_sentiment(store)
    before = store.loaded("dim_news")
    new_batches = _dates(news, "batch_date") - before
    winners, articles = None, {}
    if new_batches:
        # Each table takes few of the columns, so finding the winners again costs less than storing them.
        winners = S.article_winners(news.where(F.col("batch_date").isin(*_as_dates(new_batches))))
        inserted, rejected = _insert_news(store, winners, new_batches)
        # Topics of articles the dimension refused (no publish day) are quarantined as orphans.
        articles = {
            "fact_company_sentiment": winners.join(inserted, "news_id", "left_semi"),
            "fact_news_topic": winners.join(inserted.unionByName(rejected.select("news_id")), "news_id", "left_semi"),
        }
    batches = store.loaded("dim_news")
    for table, write in (("fact_company_sentiment", _write_sentiment), ("fact_news_topic", _write_topics)):
        record = store.latest(table)
        if table not in facts or (record is not None and set(record["batches"]) == batches):
            continue
        if record is not None and set(record["batches"]) == before:
            rows, keys = articles[table], store.version_rows("dim_news").where(F.col("load") == store.loads("dim_news")[-1])
        else:
            # The winning rows of the loaded batches are exactly the dimension's first versions;
            # those without a publish day are the articles it refused.
            record = None
            rows, keys = S.article_winners(news.where(F.col("batch_date").isin(*_as_dates(batches)))), store.read("dim_news")
        write(store, record, rows, keys, batches)


def correct_sentiment(store: WarehouseStore) -> None:
    """Bring the sentiment facts up to the company history, from the stored mentions."""

    def facts(tickers: DataFrame) -> DataFrame:
        mentions = restrict_to_keys(store.held_rows("mentions"), tickers, ["ticker"])
        return FX.build_fact_company_sentiment_with_rejects(mentions, None, store.read("dim_companies"))[0]

    _follow_companies(store, "fact_company_sentiment", facts)


def _insert_news(store: WarehouseStore, winners: DataFrame, new_batches: set[str]) -> tuple[DataFrame, DataFrame]:
    """Write the articles the dimension lacks; returns their ids, and the rows it refuses."""
    version, load = store.current_version("dim_news") or new_version(), store.next_load("dim_news", new_batches)
    ok, rejected = D.quarantine_news(S.project_news(winners))
    offset = 0
    if store.current_version("dim_news") is not None:
        seen = store.read("dim_news")
        ok = ok.join(seen.select("news_id"), "news_id", "left_anti")
        offset = int(seen.agg(F.max("news_key")).first()[0] or 0)
    rows = D.news_dimension_rows(ok)
    # Articles are wide: only their ids are sorted and stored to be numbered.
    keys = assign_keys(rows.select("update_at", "news_id"), ["update_at", "news_id"], "news_key", offset)
    keyed = rows.join(keys.select("news_id", "news_key").hint("merge"), "news_id")
    folder = f"{store.path('dim_news', version)}/load={load}"
    _write(keyed.select(*D.DIM_NEWS_COLUMNS), folder)
    _write(rejected, f"{store.quarantine_path('dim_news', version)}/load={load}")
    store.record("dim_news", version, store.loaded("dim_news") | new_batches, [*store.loads("dim_news"), load])
    return store.spark.read.parquet(folder).select("news_id"), rejected


def _append(store: WarehouseStore, table: str, record: dict | None, batches: set[str], companies: str | None = None) -> tuple[str, str]:
    """Note one more load of a table, in a new version if ``record`` is None; returns the version and the load's name."""
    version = record["version"] if record else new_version()
    load = store.next_load(table, batches)
    store.record(table, version, batches, [*(record["loads"] if record else []), load], record["restated"] if record else [], companies)
    return version, load


def _write_sentiment(store: WarehouseStore, record: dict | None, articles: DataFrame, dim_news: DataFrame, batches: set[str]) -> None:
    version, load = _append(store, "mentions", store.latest("mentions") if record else None, batches)
    folder = f"{store.path('mentions', version)}/load={load}"
    _write(FX.lookup_news(S.explode_mentions(articles), dim_news), folder)
    facts, rejects = FX.build_fact_company_sentiment_with_rejects(store.spark.read.parquet(folder), None, store.read("dim_companies"))
    version, load = _append(store, "fact_company_sentiment", record, batches, store.current_version("dim_companies"))
    _write_facts(facts, store, "fact_company_sentiment", version, load)
    _write(rejects, f"{store.quarantine_path('fact_company_sentiment', version)}/load={load}")


def _write_topics(store: WarehouseStore, record: dict | None, articles: DataFrame, dim_news: DataFrame, batches: set[str]) -> None:
    facts, rejects = FX.build_fact_news_topic_with_rejects(S.explode_topics(articles), None)
    version, load = _append(store, "fact_news_topic", record, batches)
    _write_facts(FX.lookup_news(facts, dim_news), store, "fact_news_topic", version, load)
    _write(rejects, f"{store.quarantine_path('fact_news_topic', version)}/load={load}")


# --------------------------------------------------------------------------- prices


def month_range_ms(months: list[str]) -> tuple[int, int]:
    """Epoch-millisecond bounds, with a day of margin on each side, around the given yyyy-MM months."""
    epoch = dt.datetime(1970, 1, 1)
    first = dt.datetime.strptime(min(months), "%Y-%m") - dt.timedelta(days=1)
    last = dt.datetime.strptime(max(months), "%Y-%m")
    after = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1) + dt.timedelta(days=1)
    return int((first - epoch).total_seconds() * 1000), int((after - epoch).total_seconds() * 1000)


def _price_facts(staged_bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Price facts and, flagged ``quarantined``, those set aside, so that a company month holds both."""
    conformed = FX.conform_bars(FX.lookup_as_of(staged_bars, companies, unique=True))
    return conformed.select(*FX.FACT_STOCK_PRICE_COLUMNS, "company_key", (~F.col("_fits")).alias("quarantined"))


def correct_prices(store: WarehouseStore, bars: DataFrame) -> None:
    """Bring the price facts up to the company history."""

    def facts(tickers: DataFrame) -> DataFrame:
        return _price_facts(S.stage_bars(restrict_to_keys(bars, tickers, ["ticker"])), store.read("dim_companies"))

    _follow_companies(store, "fact_stock_price", facts)


def load_prices(store: WarehouseStore, bars: DataFrame) -> None:
    """Bring the price facts up to the company history and to new bars, which may correct old ones."""
    correct_prices(store, bars)
    table = "fact_stock_price"
    batches, record = _dates(bars, "batch_date"), store.latest(table)
    new_batches = batches - store.loaded(table)
    if record is None:
        version, load = _append(store, table, None, batches, store.current_version("dim_companies"))
        _write_facts(_price_facts(S.stage_bars(bars), store.read("dim_companies")), store, table, version, load)
    elif new_batches:
        fresh = bars.where(F.col("batch_date").isin(*_as_dates(new_batches)))
        month = F.date_format(C.epoch_day("t"), "yyyy-MM")
        months = sorted({r[0] for r in fresh.select(month).distinct().collect() if r[0] is not None})
        if months:
            low, high = month_range_ms(months)
            # The range on t reaches the Parquet scan; the month test is exact.
            scope = bars.where((F.col("t") >= low) & (F.col("t") < high)).where(month.isin(*months))
            stored = store.held_rows(table).where(F.expr("day_key DIV 100").isin([int(m.replace("-", "")) for m in months]))
            _replace_differing(store, table, _price_facts(S.stage_bars(scope), store.read("dim_companies")), stored, new_batches)
        record = store.latest(table)
        store.record(table, record["version"], batches, record["loads"], record["restated"], record["companies"])


def load_counts(store: WarehouseStore) -> DataFrame:
    """Rows and quarantined rows of the current version of each warehouse table."""
    rows = []
    for table in WAREHOUSE_TABLES:
        if store.current_version(table) is not None:
            rows.append((table, store.read(table).count(), store.count_quarantined(table)))
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint, quarantined bigint")
