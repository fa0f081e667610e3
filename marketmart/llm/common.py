"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.session import work_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Later steps then start from files that every executor can read, so losing an
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds`` (a null id is in fold 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))
