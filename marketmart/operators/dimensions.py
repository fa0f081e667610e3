"""Dimension maintenance: type-2 company history and the insert-only news dimension.

Both dimensions are available two ways that give the same rows:

* whole-history builds (``build_dim_companies``, ``build_dim_news``) express
  the month-by-month or batch-by-batch load as one declarative plan with
  window functions, so a full reload is a single distributed job;
* incremental steps (``scd2_merge``, ``insert_if_absent``) take the current
  state and one batch and return the next state, for daily and streaming loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions import columns as C
from marketmart.operators.common import keep_first, null_safe_changed, plain_changed
from marketmart.operators.keys import assign_keys
from marketmart.operators.staging import STAGED_COMPANIES_SQL, STAGED_NEWS_SQL

COMPANY_BUSINESS_KEY = ["company_id", "company_region_name"]
_BEFORE_ALL = dt.date(1900, 1, 1)

# The attributes whose change opens a new company version.
TRACKED_COMPANY_ATTRIBUTES = [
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

# Warehouse NOT NULL columns of a company version that staging may leave NULL.
REQUIRED_COMPANY_COLUMNS = [
    "company_name",
    "company_ticker",
    "company_is_delisted",
    "company_currency",
    "company_region_name",
]

DIM_COMPANY_COLUMNS = [
    "company_key",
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
    "effective_date",
    "end_date",
    "is_current",
]

DIM_NEWS_COLUMNS = [
    "news_key",
    "news_id",
    "news_title",
    "news_url",
    "news_time_published",
    "news_authors",
    "news_summary",
    "news_source",
    "news_overall_sentiment_score",
    "news_overall_sentiment_label",
    "update_at",
]


def _all_present(cols: list[str]) -> Column:
    expr = F.lit(True)
    for c in cols:
        expr = expr & F.col(c).isNotNull()
    return expr


def quarantine_companies(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged companies into loadable rows and rows breaking a NOT NULL column."""
    ok = _all_present(REQUIRED_COMPANY_COLUMNS)
    return staged.where(ok), staged.where(~ok)


def current_rows(dim: DataFrame) -> DataFrame:
    """The open version of each entity."""
    return dim.where(F.col("is_current"))


# --------------------------------------------------------------------------- companies, whole history


def _with_spans(rows: DataFrame, null_safe: bool) -> DataFrame:
    """Rows that open a version, with ``effective_date``, ``end_date`` and ``is_current``.

    A company's months are those that list it in any region.  A version lasts while each of
    them lists the company in the same region with the same attributes, so a company that
    moves closes its version in the region it left.  Months without the company change nothing.
    """
    months = Window.partitionBy("company_id").orderBy(F.unix_date("snapshot_date"))
    before = F.max("snapshot_date").over(months.rangeBetween(Window.unboundedPreceding, -1))
    after = F.min("snapshot_date").over(months.rangeBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("_before", before).withColumn("_after", after)
    w = Window.partitionBy(*COMPANY_BUSINESS_KEY).orderBy("snapshot_date")
    current = [F.col(c) for c in TRACKED_COMPANY_ATTRIBUTES]
    previous = [F.lag(c).over(w) for c in TRACKED_COMPANY_ATTRIBUTES]
    changed = null_safe_changed(current, previous) if null_safe else plain_changed(current, previous)
    last_listed = F.lag("snapshot_date").over(w)
    opens = last_listed.isNull() | (last_listed != F.col("_before")) | changed
    edges = (
        rows.withColumn("_opens", opens)
        .withColumn("_closes", F.coalesce(F.lead("_opens").over(w), F.lit(True)))
        .where("_opens OR _closes")
    )
    # Only the first and the last row of each version are left.
    ended = F.when(F.col("_closes"), F.col("_after")).otherwise(F.lead("_after").over(w))
    return (
        edges.withColumn("end_date", C.midnight(ended))
        .where("_opens")
        .withColumn("effective_date", C.midnight("snapshot_date"))
        .withColumn("is_current", F.col("end_date").isNull())
        .drop("_before", "_after", "_opens", "_closes")
    )


def company_version_starts(staged: DataFrame, null_safe: bool = True) -> DataFrame:
    """Staged rows that open a version, with its validity; rows breaking NOT NULL are ignored."""
    return _with_spans(quarantine_companies(staged)[0], null_safe)


def company_versions(staged: DataFrame, null_safe: bool = True) -> DataFrame:
    """Type-2 company history without surrogate keys (what lookups and analyses need)."""
    return company_version_starts(staged, null_safe).select(*[c for c in DIM_COMPANY_COLUMNS if c != "company_key"])


def build_dim_companies(staged: DataFrame, null_safe: bool = True) -> DataFrame:
    """Type-2 company history from every staged month, applied in date order, with keys.

    Keys follow (effective_date, company_id, region), so they are unique, never
    reused, and the same as a month-by-month load would issue.
    """
    keyed = assign_keys(
        company_versions(staged, null_safe), ["effective_date", "company_id", "company_region_name"], "company_key"
    )
    return keyed.select(*DIM_COMPANY_COLUMNS)


# --------------------------------------------------------------------------- companies, one month at a time


def scd2_classify(batch: DataFrame, dim: DataFrame, null_safe: bool = True) -> DataFrame:
    """Each batch row with ``change`` = new, changed or unchanged against the current versions."""
    cur = current_rows(dim).select(
        *COMPANY_BUSINESS_KEY, *[F.col(c).alias(f"_cur_{c}") for c in TRACKED_COMPANY_ATTRIBUTES]
    )
    joined = batch.join(cur, COMPANY_BUSINESS_KEY, "left")
    current = [F.col(c) for c in TRACKED_COMPANY_ATTRIBUTES]
    previous = [F.col(f"_cur_{c}") for c in TRACKED_COMPANY_ATTRIBUTES]
    differs = null_safe_changed(current, previous) if null_safe else plain_changed(current, previous)
    change = (
        F.when(F.col("_cur_company_name").isNull() & F.col("_cur_company_ticker").isNull(), F.lit("new"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    # A current version always has a name and ticker (they are NOT NULL), so a
    # NULL pair after the left join means no current version exists.
    return joined.withColumn("change", change).drop(*previous)


def scd2_expire(dim: DataFrame, end: Column) -> DataFrame:
    """Close the current versions for which ``end`` is not null at that time."""
    closes = F.col("is_current") & end.isNotNull()
    return dim.withColumns(
        {"end_date": F.when(closes, end).otherwise(F.col("end_date")), "is_current": F.col("is_current") & ~closes}
    ).select(*DIM_COMPANY_COLUMNS)


def scd2_merge(dim: DataFrame | None, batch: DataFrame, offset: int, null_safe: bool = True) -> tuple[DataFrame, DataFrame]:
    """One type-2 step: the next dimension state after applying one staged month.

    ``batch`` holds one snapshot; ``offset`` is the largest key issued so far.
    Returns (next state, classified batch).  The caller publishes the next
    state whole, so a failure never leaves a half-applied month.
    """
    ok, _ = quarantine_companies(batch)
    spark = batch.sparkSession
    if dim is None:
        dim = spark.createDataFrame([], dim_company_schema(batch))
    classified = scd2_classify(ok, dim, null_safe)
    as_of = C.midnight("snapshot_date")
    inserts = classified.where(F.col("change") != "unchanged").select(
        *[c for c in DIM_COMPANY_COLUMNS if c not in ("company_key", "effective_date", "end_date", "is_current")],
        as_of.alias("effective_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    keyed = assign_keys(inserts, ["effective_date", "company_id", "company_region_name"], "company_key", offset)
    # Every current version of a company in the batch ends, but for those the batch repeats.
    listed = ok.groupBy("company_id").agg(F.max(as_of).alias("_as_of"))
    same = classified.where(F.col("change") == "unchanged").select(*COMPANY_BUSINESS_KEY, F.lit(True).alias("_same"))
    flagged = dim.join(listed, "company_id", "left").join(same, COMPANY_BUSINESS_KEY, "left")
    expired = scd2_expire(flagged, F.when(F.col("_same").isNull(), F.col("_as_of")))
    return expired.unionByName(keyed.select(*DIM_COMPANY_COLUMNS)), classified


def scd2_merge_months(dim: DataFrame | None, staged: DataFrame, offset: int, null_safe: bool = True) -> DataFrame:
    """Apply several staged months at once; equal to applying them one by one with ``scd2_merge``.

    Every month in ``staged`` must be later than the versions in ``dim``.  The
    current version of each company and region seeds the comparison, so the
    first new month is compared with what the dimension holds, and later months
    with the month before them, as in the whole-history build.
    """
    ok, _ = quarantine_companies(staged)
    attrs = [c for c in DIM_COMPANY_COLUMNS if c not in ("company_key", "effective_date", "end_date", "is_current")]
    rows = ok.select(*attrs, "snapshot_date", F.lit(False).alias("_seed"))
    if dim is not None:
        # All current versions stand as of one day, before any new month.
        seed = current_rows(dim).select(*attrs, F.lit(_BEFORE_ALL).alias("snapshot_date"), F.lit(True).alias("_seed"))
        rows = seed.unionByName(rows)
    spans = _with_spans(rows, null_safe)
    versions = spans.where(~F.col("_seed"))
    keyed = assign_keys(versions, ["effective_date", "company_id", "company_region_name"], "company_key", offset)
    new_rows = keyed.select(*DIM_COMPANY_COLUMNS)
    if dim is None:
        return new_rows
    ended = spans.where("_seed").select(*COMPANY_BUSINESS_KEY, F.col("end_date").alias("_ended"))
    expired = scd2_expire(dim.join(ended, COMPANY_BUSINESS_KEY, "left"), F.col("_ended"))
    return expired.unionByName(new_rows)


def dim_company_schema(batch: DataFrame):
    """The company dimension's schema, with attribute types taken from staged companies."""
    from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

    fields = {f.name: f.dataType for f in batch.schema.fields}
    out = []
    for c in DIM_COMPANY_COLUMNS:
        if c == "company_key":
            out.append(StructField(c, LongType()))
        elif c in ("effective_date", "end_date"):
            out.append(StructField(c, TimestampType()))
        elif c == "is_current":
            out.append(StructField(c, BooleanType()))
        else:
            out.append(StructField(c, fields[c]))
    return StructType(out)


# --------------------------------------------------------------------------- news


def quarantine_news(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged articles into loadable rows and rows without a publish day."""
    ok = F.col("news_day_key").isNotNull()
    return staged.where(ok), staged.where(~ok)


def news_dimension_rows(staged: DataFrame) -> DataFrame:
    """Staged articles in dimension form (without the key)."""
    return staged.select(
        "news_id",
        "news_title",
        "news_url",
        C.midnight(C.key_to_date("news_day_key")).alias("news_time_published"),
        "news_authors",
        "news_summary",
        "news_source",
        "news_overall_sentiment_score",
        "news_overall_sentiment_label",
        C.midnight("batch_date").alias("update_at"),
    )


def build_dim_news(staged: DataFrame) -> DataFrame:
    """Insert-only news dimension over all batches in date order.

    ``staged`` already holds the first version of each article (earliest batch
    wins), which is the row an insert-only load keeps; keys follow the order
    articles were first loaded.
    """
    ok, _ = quarantine_news(staged)
    keyed = assign_keys(news_dimension_rows(ok), ["update_at", "news_id"], "news_key")
    return keyed.select(*DIM_NEWS_COLUMNS)


def loaded_news(staged: DataFrame) -> DataFrame:
    """The news dimension's rows without keys (what analyses need)."""
    return news_dimension_rows(quarantine_news(staged)[0])


def insert_if_absent(dim: DataFrame | None, batch: DataFrame, key: str, dedupe_order: list[Column] | None = None) -> DataFrame:
    """Rows of ``batch`` whose business key is not yet in ``dim`` (one per key).

    Seen keys are never updated.  With ``dedupe_order`` the batch keeps one row
    per key first; without it, repeats inside the batch all pass.
    """
    if dedupe_order is not None:
        batch = keep_first(batch, [key], dedupe_order)
    if dim is None:
        return batch
    return batch.join(dim.select(key), key, "left_anti")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements stating the whole-history dimensions (raw tables as views).

DIM_COMPANIES_SQL = f"""
WITH ok AS (
    SELECT * FROM ({STAGED_COMPANIES_SQL}) s
    WHERE company_name IS NOT NULL AND company_ticker IS NOT NULL AND company_is_delisted IS NOT NULL
      AND company_currency IS NOT NULL AND company_region_name IS NOT NULL
), months AS (
    SELECT company_id, snapshot_date, lag(snapshot_date) OVER m AS before, lead(snapshot_date) OVER m AS after
    FROM (SELECT DISTINCT company_id, snapshot_date FROM ok)
    WINDOW m AS (PARTITION BY company_id ORDER BY snapshot_date)
), flagged AS (
    SELECT *,
           lag(snapshot_date) OVER w IS NULL
           OR lag(snapshot_date) OVER w <> before
           OR company_name IS DISTINCT FROM lag(company_name) OVER w
           OR company_ticker IS DISTINCT FROM lag(company_ticker) OVER w
           OR company_is_delisted IS DISTINCT FROM lag(company_is_delisted) OVER w
           OR company_category IS DISTINCT FROM lag(company_category) OVER w
           OR company_currency IS DISTINCT FROM lag(company_currency) OVER w
           OR company_location IS DISTINCT FROM lag(company_location) OVER w
           OR company_exchange_name IS DISTINCT FROM lag(company_exchange_name) OVER w
           OR company_industry_name IS DISTINCT FROM lag(company_industry_name) OVER w
           OR company_sic_industry IS DISTINCT FROM lag(company_sic_industry) OVER w
           OR company_sic_sector IS DISTINCT FROM lag(company_sic_sector) OVER w AS opens
    FROM ok JOIN months USING (company_id, snapshot_date)
    WINDOW w AS (PARTITION BY company_id, company_region_name ORDER BY snapshot_date)
), closing AS (
    SELECT *, coalesce(lead(opens) OVER (PARTITION BY company_id, company_region_name ORDER BY snapshot_date), true) AS closes
    FROM flagged
), edges AS (
    SELECT *, CASE WHEN closes THEN after
                   ELSE lead(after) OVER (PARTITION BY company_id, company_region_name ORDER BY snapshot_date) END AS ended
    FROM closing WHERE opens OR closes
), versions AS (
    SELECT *, CAST(snapshot_date AS TIMESTAMP) AS effective_date, CAST(ended AS TIMESTAMP) AS end_date
    FROM edges WHERE opens
)
SELECT row_number() OVER (ORDER BY effective_date, company_id, company_region_name) AS company_key,
       company_id, company_name, company_ticker, company_is_delisted, company_category, company_currency,
       company_location, company_exchange_name, company_region_name, company_industry_name,
       company_sic_industry, company_sic_sector, effective_date, end_date, end_date IS NULL AS is_current
FROM versions
"""

DIM_NEWS_SQL = f"""
SELECT row_number() OVER (ORDER BY batch_date, news_id) AS news_key, news_id, news_title, news_url,
       CAST(strptime(CAST(news_day_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP) AS news_time_published,
       news_authors, news_summary, news_source, news_overall_sentiment_score, news_overall_sentiment_label,
       CAST(batch_date AS TIMESTAMP) AS update_at
FROM ({STAGED_NEWS_SQL}) s
WHERE news_day_key IS NOT NULL
"""
