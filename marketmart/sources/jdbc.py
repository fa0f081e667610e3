"""Relational database tables over JDBC: idempotent appends of facts and database-side reads.

A fact export must not duplicate a day it has already written.  Spark's JDBC
writer only appends, so the export first reads back, through a database-side
query, the keys already present for the days being written and appends only
the rows whose key is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of a query that the database runs (its filters never leave the database)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def export_facts(
    facts: DataFrame,
    url: str,
    table: str,
    key: list[str],
    day_col: str = "day_key",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append facts whose key is not yet in the table, then read back the written days.

    The days are a short list (one per loaded day), so they are inlined into the
    database-side query as literals.
    """
    spark = facts.sparkSession
    days = sorted({int(r[0]) for r in facts.select(day_col).distinct().collect()})
    if not days:
        return facts.limit(0)
    in_days = ", ".join(str(d) for d in days)
    key_cols = ", ".join(key)
    try:
        present = read_jdbc(spark, url, f"SELECT {key_cols} FROM {table} WHERE {day_col} IN ({in_days})", properties)
        missing = facts.join(present, key, "left_anti")
    except Exception as exc:
        if "does not exist" not in str(exc).lower() and "not found" not in str(exc).lower():
            raise
        missing = facts
    append_jdbc(missing, url, table, properties)
    columns = ", ".join(facts.columns)
    back = read_jdbc(spark, url, f"SELECT {columns} FROM {table} WHERE {day_col} IN ({in_days})", properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in facts.schema.fields])
