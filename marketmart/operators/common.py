"""Small DataFrame building blocks used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    Written as ``row_number() == 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task already keeps only
    its best row per key, which collapses repeats and hot keys before they
    reach one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Bits of the table that tells which keys may occur more than once: 8 MB, however many rows there are.
REPEAT_BITS = 1 << 26


def keep_first_of_rare_repeats(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """``keep_first`` for wide rows of which few share their key: only those are sorted and shuffled.

    A first pass over the keys alone marks the digests that occur more than once in a bit table of fixed size.
    A key that is marked by chance takes the longer way, too, so the result is exact.
    """
    digests = df.select(F.xxhash64(key).alias("_digest")).groupBy("_digest").agg(F.count("*").alias("_n"))
    slot = F.pmod(F.col("_digest"), F.lit(REPEAT_BITS)).alias("_slot")
    marks = (
        digests.where("_n > 1")
        .select(slot)
        .groupBy(F.shiftright("_slot", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(_slot % 64 AS INT)))").alias("_marks"))
    )
    marked = (
        df.withColumn("_digest", F.xxhash64(key))
        .withColumn("_slot", slot)
        .withColumn("_word", F.shiftright("_slot", 6))
        .join(F.broadcast(marks), "_word", "left")
    )
    repeated = F.expr("coalesce(shiftright(_marks, CAST(_slot % 64 AS INT)) & 1, 0) = 1")
    return marked.where(~repeated).select(*df.columns).unionByName(keep_first(marked.where(repeated).select(*df.columns), [key], order))


def null_safe_changed(current: Sequence[Column], previous: Sequence[Column]) -> Column:
    """True when any pair differs, treating two NULLs as equal and NULL vs value as a change."""
    expr = F.lit(False)
    for cur, prev in zip(current, previous, strict=True):
        expr = expr | ~cur.eqNullSafe(prev)
    return expr


def plain_changed(current: Sequence[Column], previous: Sequence[Column]) -> Column:
    """True when any pair differs under ``!=``; a change to or from NULL is not seen."""
    expr = F.lit(False)
    for cur, prev in zip(current, previous, strict=True):
        expr = expr | F.coalesce(cur != prev, F.lit(False))
    return expr


def empty_like(df: DataFrame) -> DataFrame:
    """A typed, empty DataFrame with the schema of ``df``."""
    return df.sparkSession.createDataFrame([], df.schema)


def restrict_to_keys(df: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``batch`` (a semi join; nothing is collected)."""
    return df.join(batch.select(*key), list(key), "left_semi")


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The distinct business keys of a batch."""
    return df.select(*key).distinct()


def split_matched(joined: DataFrame, probe: str) -> tuple[DataFrame, DataFrame]:
    """After an outer join, (rows that matched, rows that did not) by a column of the other side."""
    return joined.where(F.col(probe).isNotNull()), joined.where(F.col(probe).isNull())


def row_digest(df: DataFrame) -> Column:
    """A digest that tells a row's values from all others, so that whole rows need not be shuffled to compare them."""
    return F.md5(F.to_json(F.struct(*df.columns)))
