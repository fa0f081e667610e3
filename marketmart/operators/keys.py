"""Surrogate keys: dense, unique BIGINTs that follow a sort order, computed in parallel.

A global ``row_number()`` without a partition runs in one task.  Instead the
rows are range-partitioned on the sort order, numbered inside each partition,
and shifted by the row counts of all earlier partitions.  The result equals
``offset + row_number() over (order by ...)`` whatever the partitioning, as
long as the order is total (end it with the business key).

The numbered rows feed two plans (the per-partition counts and the final
join), and range boundaries come from sampling the input, so the numbered
rows are stored once in the shared work folder: both plans read
the same written rows, lineage is cut there, and no cached data is
left behind in the session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.session import stored

# monotonically_increasing_id puts the partition id in the upper 31 bits and
# the row number within the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def assign_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    key_col: str,
    offset: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = offset + 1-based rank of each row under ``order``.

    ``offset`` is usually the largest key already issued, so new keys are never
    reused.  It may be a literal or a one-row aggregate expression column.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_row", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)))
    )
    numbered = stored(numbered, "numbered")
    # One row per partition: the table is bounded by the partition count.
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    base = offset if isinstance(offset, Column) else F.lit(int(offset))
    return (
        numbered.join(F.broadcast(starts), "_part")
        .withColumn(key_col, (base + F.col("_start") + F.col("_row") + 1).cast("bigint"))
        .drop("_mid", "_part", "_row", "_start")
    )


def max_key(df: DataFrame | None, key_col: str) -> int:
    """Largest key issued so far in ``df`` (0 for none)."""
    if df is None:
        return 0
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)
