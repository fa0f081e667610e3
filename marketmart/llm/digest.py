"""Locality-sensitive document fingerprints by quartiles of byte-triplet counts.

Every window of four bytes gives three triplets, which are hashed into 128 buckets.  The
fingerprint holds the text's length on a logarithmic scale, how the three quartiles of
the bucket counts relate, and for each bucket the quarter that its count falls in.  Small
edits move few counts across a quartile, so fingerprints of similar texts differ little.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 128
_BLOCK = 1 << 18
#: Difference of two fingerprints from which on they count as unlike: what unrelated texts reach.
FARTHEST = 160


def bucket_counts(data: bytes) -> np.ndarray:
    """How often the triplets of ``data`` fall in each bucket: bytes 1-2-3, 1-2-4 and 1-3-4 of each window."""
    counts = np.zeros(BUCKETS, np.int64)
    for begin in range(0, len(data), _BLOCK):
        block = np.frombuffer(data[begin : begin + _BLOCK + 3].ljust(4, b"\0"), np.uint8).astype(np.uint32)
        first, second, third, fourth = (block[k : len(block) - 3 + k] for k in range(4))
        pair = first | second << 8
        mixed = np.concatenate([pair | third << 16, pair | fourth << 16 | 1 << 24, first | third << 8 | fourth << 16 | 2 << 24])
        mixed *= np.uint32(0x9E3779B1)
        mixed >>= np.uint32(25)
        counts += np.bincount(mixed.view(np.int32), minlength=BUCKETS)
    return counts


def fingerprint(data: bytes) -> str:
    """Three header bytes and 32 bytes of bucket quarters, as hexadecimal digits."""
    counts = bucket_counts(data)
    low, middle, high = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]].tolist()
    quarters = (counts > low).astype(np.uint8) + (counts > middle) + (counts > high)
    length = min(255, round(8 * math.log2(len(data) + 1)))
    header = bytes([length, low * 255 // max(high, 1), middle * 255 // max(high, 1)])
    packed = quarters[0::4] | quarters[1::4] << 2 | quarters[2::4] << 4 | quarters[3::4] << 6
    return (header + packed.astype(np.uint8).tobytes()).hex()


def difference(a: str, b: str) -> int:
    """Sum of the bucket differences (opposite quarters count double) and bounded header differences."""
    x, y = (np.frombuffer(bytes.fromhex(v), np.uint8).astype(np.int64) for v in (a, b))
    apart = np.abs((x[3:, None] >> np.arange(0, 8, 2) & 3) - (y[3:, None] >> np.arange(0, 8, 2) & 3))
    header = np.minimum(np.abs(x[:3] - y[:3]) // np.array([4, 16, 16]), 12)
    return int(apart.sum() + 3 * (apart == 3).sum() + header.sum())


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, falling to 0 at the difference that unrelated texts reach."""
    return 1.0 if a == b else max(0.0, 1 - difference(a, b) / FARTHEST)


def with_following(docs: DataFrame, order: str) -> DataFrame:
    """Deal the rows into ranges of ``order``, each range followed by a copy of the next range's first row.

    Ranges and the rows in them run downwards; the last range is followed by the very
    first row, and nulls have a range of their own at the end.  There are four ranges for
    each shuffle partition of the session.  Adds ``range_no``, and ``borrowed``, which marks
    the copies.  Only the borders of the ranges come to the driver.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.approxQuantile(order, [k / ranges for k in range(1, ranges)], 0.1 / ranges)
    splits = [-math.inf, *(sorted(set(found)) or [0.0]), math.inf]
    dealt = (
        Bucketizer(splits=splits, inputCol="order_value", outputCol="range_value", handleInvalid="keep")
        .transform(docs.withColumn("order_value", F.col(order).cast("double")))
        .withColumn("range_no", F.when(F.col(order).isNull(), 1).otherwise(-F.col("range_value")).cast("int"))
        .drop("order_value", "range_value")
    )
    firsts = dealt.groupBy("range_no").agg(F.max(order).alias("first_value"))
    every = Window.orderBy("range_no")  # one row for each range
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("range_no").over(every), F.max("range_no").over(whole))
    firsts = firsts.select("first_value", before.alias("before_no"))
    copies = (
        dealt.join(F.broadcast(firsts), F.col(order).eqNullSafe(F.col("first_value")))
        .withColumn("range_no", F.col("before_no"))
        .drop("first_value", "before_no")
    )
    return dealt.withColumn("borrowed", F.lit(False)).unionByName(copies.withColumn("borrowed", F.lit(True)))


def edited_text(text: str, donor: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``donor``, or all it has."""
    part = len(text) // 3
    return text[: len(text) - part] + donor[:part]


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document and an edited copy, and compare it with that copy and the next document.

    The next document has the next lower id; after the lowest comes the highest.  A null
    text counts as empty.  Rows of one id follow each other by text; a null id comes last.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the row that waits for its follower
        for batch in batches:
            out = []
            for range_no, borrowed, key, body in zip(batch["range_no"], batch["borrowed"], batch["doc_id"], batch["text"]):
                own = fingerprint(body.encode())
                if held is not None and held[0] == range_no:
                    _, previous, text_before, print_before = held
                    edited = edited_text(text_before, body).encode()
                    edited_print = fingerprint(edited)
                    out.append((
                        previous, len(text_before), hashlib.sha256(edited).hexdigest(), print_before, edited_print,
                        likeness(print_before, edited_print), likeness(print_before, own),
                    ))
                held = None if borrowed else (range_no, None if pd.isna(key) else int(key), body, own)
            columns = [x.split()[0] for x in schema.split(", ")]
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    dealt = with_following(rows, "doc_id")
    return (
        dealt.repartition("range_no")
        .sortWithinPartitions("range_no", "borrowed", F.desc_nulls_last("doc_id"), "text")
        .mapInPandas(compare, schema)
    )
