"""Raw feed files: one indented JSON array per feed and day, and their landing as typed batches.

A JSON array file cannot be split, so each file is read whole (``wholetext``)
and parsed with ``from_json`` against an array of compact JSON strings; the
records are then typed with the feed's declared schema by position, which
keeps ``T`` and ``t`` apart without changing the session's case sensitivity.
Parallelism is per file until the records are landed as Parquet.

Raw files lie under ``<root>/<feed>/year=YYYY/month=MM/`` and end in their
date, ``..._YYYY_MM_DD.json``.  A landed batch holds all that came of one file:

* ``record``: the array's objects, typed, and as JSON text with undeclared fields too,
* ``rejected``: elements that are no objects, and the whole text of an unreadable file,
* ``file``: one row for the file itself, so that an empty file lands as an empty batch.

All three are written together, so landing a file again replaces its whole batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.sources.responses import FEED_RECORD, record_array, storage_fields, write_batches


def read_elements(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """Every element of the JSON array files under ``path`` (recursively), as compact JSON text.

    Returns ``source_file`` (the file's name), ``kind`` (``file``, ``record`` or ``rejected``), ``position``
    (index in its array) and ``record``.  Each file has one row of kind ``file``.  A missing folder has no files.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    try:
        files = reader.text(path, wholetext=True).select("value", F.col("_metadata.file_name").alias("source_file"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame([], "value string, source_file string")
    array = record_array(F.col("value"), None)
    elements = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(array, F.array("value")))
    read = files.select("source_file", array.isNotNull().alias("readable"), F.posexplode(elements).alias("at", "record"))
    is_record = F.col("readable") & F.col("record").startswith("{")
    kind = F.when(F.col("at") == 0, "file").when(is_record, "record").otherwise("rejected")
    return read.select("source_file", kind.alias("kind"), F.when(F.col("at") > 0, F.col("at") - 1).alias("position"), "record")


def _typed(elements: DataFrame, feed: str, *columns: str) -> DataFrame:
    """``columns``, then the declared fields of each record (NULL for other kinds)."""
    values = F.from_json(F.when(F.col("kind") == "record", F.col("record")).otherwise("{}"), FEED_RECORD[feed])
    return elements.select(*columns, F.inline(F.array(values)).alias(*(f.name for f in storage_fields(feed))))


def read_feed(spark: SparkSession, path: str, feed: str, path_glob: str | None = None) -> DataFrame:
    """Records of every JSON array file under ``path`` (recursively), typed by the feed's schema.

    Adds ``source_file`` (the file's name) and ``position`` (index in its array).
    An empty array or an unreadable file gives no rows, never an error.
    """
    elements = read_elements(spark, path, path_glob).where(F.col("kind") == "record")
    return _typed(elements, feed, "source_file", "position")


def batch_file_glob(batch_date: str) -> str:
    """File-name pattern of one day's raw file, e.g. ``crawl_ohlc_2025_04_17.json``."""
    return f"*_{batch_date.replace('-', '_')}.json"


def read_feed_batch(spark: SparkSession, root: str, feed: str, batch_date: str) -> DataFrame:
    """Records of the raw files of one batch date under ``root``; a missing folder gives an empty, typed batch."""
    return read_feed(spark, root, feed, batch_file_glob(batch_date))


_LANDED = [
    T.StructField("source_file", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("record", T.StringType()),
]


def land_files(spark: SparkSession, root: str, feed: str, dst: str, batch_date: str | None = None) -> None:
    """Land the raw files of a feed, or only those of ``batch_date``, as one typed batch for each day.

    A file without a date in its name is an error.  Days without a file keep the batch they have.
    """
    elements = read_elements(spark, f"{root}/{feed}", batch_file_glob(batch_date) if batch_date else "*.json")
    day = F.to_date(F.regexp_extract("source_file", r"_(\d{4}_\d{2}_\d{2})\.json$", 1), "yyyy_MM_dd")
    write_batches(_typed(elements.withColumn("batch_date", day), feed, "batch_date", *(f.name for f in _LANDED)), feed, dst)


def read_landed_files(spark: SparkSession, dst: str, feed: str, kind: str = "record") -> DataFrame:
    """All landed rows of a feed of one kind, with ``feed`` and ``batch_date``."""
    place = [T.StructField("feed", T.StringType()), T.StructField("batch_date", T.DateType())]
    rows = spark.read.schema(T.StructType(_LANDED + storage_fields(feed) + place)).parquet(dst)
    return rows.where((F.col("feed") == feed) & (F.col("kind") == kind))
