"""Remove passages that repeat anywhere in a corpus, byte for byte.

A passage of ``length`` bytes repeats if it also begins at another place, in the same document or
another.  To bring equal passages together without moving all text, every passage is known by
its anchor: the place within it where a short substring has the least hash.  Equal passages have
equal anchors at equal distances.  Neighbouring passages with one anchor form a stretch.  Only
stretches whose anchor's hash occurs more than once can repeat.  Equal stretches repeat as a whole; the
differing ones of an anchor are compared by sorting their suffixes, after which equal beginnings are neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import saved
from marketmart.llm.suffix_order import suffix_order

LENGTH = 400
_ANCHOR = 64  # bytes of the hashed substring, a power of two
_BLOCK = 1 << 20
_RANDOM = np.random.default_rng(20).integers(1, 1 << 63, (2, 256), np.uint64, endpoint=True) | np.uint64(1)
#: Words end after a blank or line end, or after one in eight of the bytes of other scripts.
_WORD_END = np.array([b in (32, 10) or b >= 128 and b % 8 == 0 for b in range(256)])
_SORTED_BYTES = 4 << 20  # suffixes of about so many bytes are sorted at once


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes the place of the least one; the first of equal ones."""
    least = (hashes & ~np.uint64((1 << 22) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(hashes) - width + 1], least[width - reach :])
    return (least & np.uint64((1 << 22) - 1)).astype(np.int64)


def stretches(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last passage begin, and a digest of the text of each stretch of ``data``."""
    anchor = min(_ANCHOR, 1 << (length.bit_length() - 2))
    found = []
    for begin in range(0, len(data) - length + 1, _BLOCK):
        block = np.frombuffer(data[begin : begin + _BLOCK + length - 1], np.uint8)
        hashes, reach = _RANDOM[0][block], 1
        while reach < anchor:
            hashes = hashes[:-reach] * _RANDOM[1][reach] + hashes[reach:]
            reach *= 2
        hashes = _mixed(hashes)
        places = _least_places(hashes, length - anchor + 1)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], len(places)) - 1
        powers = np.multiply.accumulate(np.full(len(block) + 1, _RANDOM[1][0]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_RANDOM[1][block] * powers[:-1], dtype=np.uint64)])
        text = (sums[last + length] - sums[first]) * powers[len(block) - first]  # alike wherever the text stands...
        text *= _power(powers, len(block))  # ...and however long the block is
        found.append((hashes[places[first]], first + begin, last + begin, _mixed(text + (last - first).astype(np.uint64))))
    if not found:
        return (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _power(powers: np.ndarray, size: int) -> np.uint64:
    """The factor that undoes the base's power ``size``: odd numbers have inverses modulo 2**64."""
    return np.uint64(pow(int(powers[size]), -1, 1 << 64))


def repeated_begins(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, whether the passage at each begin occurs at another place of these texts.

    The suffixes that begin at words are sorted as sequences of words.  A passage is then known by
    the rest of the word that it begins in and by the neighbourhood of the next word's suffix: those
    suffixes around it that share all bytes that the passage still needs.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined + bytes(length), np.uint8)
    stops = np.cumsum([len(x) for x in texts])
    is_end = _WORD_END[data[: len(joined)]]
    is_end[stops - 1] = True
    ends = np.flatnonzero(is_end) + 1
    begins = np.concatenate([[0], ends[:-1]])
    words = [joined[b:e] for b, e in zip(begins.tolist(), ends.tolist())]
    border = dict.fromkeys(stops.tolist())
    number = {word: k for k, word in enumerate(sorted(set(words)), 1)}
    symbols, at = [], np.empty(len(words), np.int64)
    for k, (word, end) in enumerate(zip(words, ends.tolist())):
        at[k] = len(symbols)
        symbols.append(number[word])
        if end in border:
            symbols.append(0)  # below all words, so that a text's end comes first
    word_at = np.full(len(symbols), -1, np.int64)
    word_at[at] = np.arange(len(words))
    order = word_at[np.array(suffix_order(symbols))]
    order = order[order >= 0]
    rank = np.empty(len(words) + 1, np.int64)
    rank[order] = np.arange(len(words))
    rank[-1] = -1

    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    shared = np.zeros(len(words), np.int64)  # bytes in common with the suffix before
    for k in range(1, len(words), 4096):
        here, before = begins[order[k : k + 4096]], begins[order[k - 1 : k + 4095][: len(order[k : k + 4096])]]
        differ = windows[here] != windows[before]
        shared[k : k + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)

    sizes = np.array([len(x) for x in texts])
    starts = np.concatenate([np.arange(e - n, e - length + 1) for n, e in zip(sizes.tolist(), stops.tolist())])
    next_word = np.searchsorted(ends, starts, "right")
    rest = np.minimum(ends[next_word] - starts, length)
    powers = np.multiply.accumulate(np.full(len(joined) + 1, _RANDOM[1][0]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_RANDOM[1][data[: len(joined)]] * powers[:-1], dtype=np.uint64)])
    key = (sums[starts + rest] - sums[starts]) * powers[len(joined) - starts]
    key = _mixed(key + rest.astype(np.uint64))
    for size in np.unique(rest).tolist():
        chosen = np.flatnonzero(rest == size)
        if size < length:
            around = np.cumsum(shared < length - size)
            key[chosen] += _mixed(around[rank[next_word[chosen] + 1]].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, where, counts = np.unique(key, return_inverse=True, return_counts=True)
    return np.split(counts[where] > 1, np.cumsum(sizes - length + 1)[:-1])


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, with_kept: bool = False) -> DataFrame:
    """Cut every byte that a repeating passage of ``length`` bytes covers out of each document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches cut out), ``kept_sha256`` and
    on request ``kept``, the bytes that stay (null: all).  A null text counts as empty.  Copies of a document of at
    least that length lose all their text, repeated rows included.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [x.encode() for x in batch["text"]]
            found = [stretches(x, length) for x in data]
            yield pd.DataFrame({
                "row_key": batch["row_key"],
                "doc_id": batch["doc_id"],
                "n_bytes": [len(x) for x in data],
                "sha256": [hashlib.sha256(x).hexdigest() for x in data],
                "stretches": [
                    [{"anchor": a, "first": f, "last": z, "digest": d} for a, f, z, d in zip(*(_signed(y).tolist() for y in x))]
                    for x in found
                ],
            })

    stretch = "array<struct<anchor:long,first:long,last:long,digest:long>>"
    described = saved(
        rows.mapInPandas(describe, f"row_key long, doc_id long, n_bytes long, sha256 string, stretches {stretch}"), "stretches"
    )
    every = described.select("row_key", F.inline("stretches"))
    distinct = every.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "first", "last")).alias("one"))
    anchors = distinct.groupBy("anchor").agg(F.sum("copies").alias("places"), F.count("*").alias("texts")).filter("places > 1")
    candidates = saved(distinct.join(anchors, "anchor"), "candidates")

    # The text of one stretch of each kind, where an anchor has several kinds.
    wanted = candidates.filter("texts > 1").select("one.*", "anchor", "digest").groupBy("row_key").agg(
        F.collect_list(F.struct("anchor", "digest", "first", "last")).alias("wanted")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [
                (x["anchor"], x["digest"], data[x["first"] : x["last"] + length])
                for data, wanted in zip((t.encode() for t in batch["text"]), batch["wanted"])
                for x in wanted
            ]
            yield pd.DataFrame(parts, columns=["anchor", "digest", "part"])

    cuts = rows.join(wanted, "row_key").select("text", "wanted").mapInPandas(cut, "anchor long, digest long, part binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0

        def sort(table: pd.DataFrame) -> pd.DataFrame:
            table = table.drop_duplicates(["anchor", "digest"])
            out = []
            for anchor, digest, flags in zip(table["anchor"], table["digest"], repeated_begins(table["part"].tolist(), length)):
                out += [(anchor, digest, a, b) for a, b in zip(*(x.tolist() for x in _ranges(flags)))]
            return pd.DataFrame(out, columns=["anchor", "digest", "begin", "end"])

        for batch in batches:
            held.append(batch)
            size += int(batch["part"].map(len).sum())
            if size >= _SORTED_BYTES:
                table = pd.concat(held)
                open_anchor = table["anchor"] == table["anchor"].iloc[-1]  # may go on in the next batch
                if not open_anchor.all():
                    yield sort(table[~open_anchor])
                    held = [table[open_anchor]]
                    size = int(held[0]["part"].map(len).sum())
        if held and len(table := pd.concat(held)):
            yield sort(table)

    compared = (
        cuts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "anchor long, digest long, begin long, end long")
    )
    whole = candidates.filter("copies > 1").select("anchor", "digest", F.lit(0).cast("long").alias("begin"), (F.col("one.last") - F.col("one.first")).alias("end"))
    repeating = saved(compared.unionByName(whole), "repeating")
    covered = (
        every.join(repeating, ["anchor", "digest"])
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set(F.struct((F.col("first") + F.col("begin")).alias("a"), (F.col("first") + F.col("end") + length).alias("b")))).alias("covered"))
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, body, covered in zip(batch["row_key"], batch["text"], batch["covered"]):
                data, kept, at, spans = body.encode(), [], 0, 0
                for x in covered:
                    if x["a"] > at or not spans:
                        kept.append(data[at : x["a"]])
                        spans += 1
                    at = max(at, x["b"])
                left = b"".join([*kept, data[at:]])
                out.append((key, len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left if with_kept else None))
            yield pd.DataFrame(out, columns=["row_key", "n_removed", "n_spans", "kept_sha256", "kept"])

    changed = (
        rows.join(covered, "row_key").select("row_key", "text", "covered")
        .mapInPandas(remove, "row_key long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .dropDuplicates(["row_key"])  # repeated rows have one result
    )
    return described.select("row_key", "doc_id", "n_bytes", "sha256").join(changed, "row_key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        *["kept"] * with_kept,
    )
