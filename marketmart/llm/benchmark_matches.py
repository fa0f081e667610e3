"""Passages of test items in training documents, found through an index of where every word stands.

The index is a table with one row for each word of a shard and all its places there.  A passage is looked up through its
rarest word: where the word stands, the other words' places, moved back by their distance from the passage's start,
must follow, from the next rarest word on.  Passages may stand exactly or loosely, with each word a few places off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import saved
from marketmart.llm.shards import Shard, copied_if_small, index_shards, packed, slices, unpacked, words

PASSAGE = 10  # words
OFF = 2  # how many places each word of a loose match may be off
_GAP = 64  # places between two documents, so that no match crosses them
_TOGETHER = 20_000  # items that one task looks up at once

_INDEX = "shard long, word binary, places binary, ids array<long>, sizes array<long>"
_MATCHES = "shard long, doc int, item long, begin long, end long, exact boolean"


def _begins(sizes: np.ndarray) -> np.ndarray:
    """The place of each document's first word in its shard."""
    return np.cumsum(sizes + _GAP) - sizes


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each word of the documents stands; a null text has no words."""

    def rows(shard: Shard) -> pa.RecordBatch:
        sizes, found = np.array(shard.sizes, np.int64), shard.found()
        places = np.arange(len(found)) + np.repeat(_begins(sizes) - np.cumsum(sizes) + sizes, sizes)
        word, places = np.divmod(np.sort(found << 40 | places), 1 << 40)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        gaps = np.diff(places, prepend=0)
        gaps[first] = places[first]
        data, ends = packed(gaps)
        # A row without a word has the documents.
        columns = [
            pa.array(np.full(len(first) + 1, shard.number)),
            pa.concat_arrays([shard.vocabulary(), pa.nulls(1, pa.binary())]),
            pa.concat_arrays([slices(data, ends[np.append(first, len(found))[1:] - 1]), pa.nulls(1, pa.binary())]),
            *(pa.concat_arrays([pa.nulls(len(first), pa.list_(pa.int64())), pa.array([x], pa.list_(pa.int64()))]) for x in (shard.ids, shard.sizes)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["shard", "word", "places", "ids", "sizes"])

    return saved(index_shards(docs, doc_id, text, rows, _INDEX), "place-index")


def documents(index: DataFrame) -> DataFrame:
    """The indexed documents: ``shard`` and ``doc``, which tell a row from all others, ``doc_id`` and ``n_words``."""
    rows = index.filter("word IS NULL").select("shard", F.posexplode(F.arrays_zip("ids", "sizes")).alias("doc", "of"))
    return rows.select("shard", "doc", F.col("of.ids").alias("doc_id"), F.col("of.sizes").alias("n_words"))


def find_passage(places: list[np.ndarray], off: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a passage starts with each word at most ``off`` places from its own, and which of these stand exactly.

    ``places`` has the places of the first word, of the second, and so on.
    """
    order = sorted(range(len(places)), key=lambda k: len(places[k]))
    starts = places[order[0]] - order[0]
    if off:
        starts = np.unique(starts[:, None] + np.arange(-off, off + 1))
    exact = np.ones(len(starts), bool)
    for k in order:
        nearest = np.searchsorted(places[k], starts + k - off)
        near = np.append(places[k], np.iinfo(np.int64).max)[nearest] <= starts + k + off
        starts, exact = starts[near], exact[near]
        if not len(starts):
            break
        at = np.searchsorted(places[k], starts + k)
        exact &= np.append(places[k], -1)[at] == starts + k
    # Beside an exact match there are always loose ones, which say nothing more.
    beside = np.append(starts[exact], np.iinfo(np.int64).max)[np.searchsorted(starts[exact], starts - off)] <= starts + off
    return starts[exact | ~beside], exact[exact | ~beside]


def _joined(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of what stretches of one length cover together."""
    starts = np.unique(starts)
    apart = np.diff(starts) > length
    return starts[np.append(True, apart)], starts[np.append(apart, True)] + length


def _matches(places: list[np.ndarray], items: pd.DataFrame, passage: int, off: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """Covered stretches for each item; ``items`` has the word of ``places`` at each offset of each item."""
    for item, own in items.sort_values(["item", "offset"]).groupby("item"):
        length = min(passage, int(own["length"].iloc[0]))
        offset, word = own["offset"].to_numpy(), own["word"].tolist()
        whole = np.flatnonzero(offset[length - 1 :] - offset[: max(0, len(offset) - length + 1)] == length - 1)  # all its words occur
        found = [find_passage([places[w] for w in word[k : k + length]], off) for k in whole.tolist()]
        for exact in (True, False):
            starts = np.concatenate([np.empty(0, np.int64), *(s[e == exact] for s, e in found)])
            if len(starts):
                yield item, *_joined(starts, length), exact


def find_matches(index: DataFrame, items: DataFrame, passage: int = PASSAGE, off: int = OFF, text: str = "text") -> DataFrame:
    """Stretches of documents that match ``passage`` consecutive words of an item, or the whole of a shorter item.

    ``items`` has a number ``item`` for each row and its text; items without a word match nothing.  Returns ``shard`` and
    ``doc`` as ``documents`` has them, ``item``, ``begin`` and ``end`` in words, and ``exact``: false where only loose
    matches start, with words up to ``off`` places from their own.  Stretches of one item and kind do not overlap.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, part, body in zip(batch["item"], batch["part"], batch["text"]):
                found = words(body)
                yield pd.DataFrame({"item": item, "part": part, "word": found, "offset": range(len(found)), "length": len(found)})

    if not 0 <= off < _GAP // 2:
        raise ValueError(f"off must be from 0 to {_GAP // 2 - 1}")
    parts = items.count() // _TOGETHER + 1
    rows = items.select("item", F.pmod(F.xxhash64("item"), F.lit(parts)).cast("int").alias("part"), F.col(text).alias("text"))
    standing = rows.mapInPandas(split, "item long, part int, word binary, offset int, length int")
    wanted = saved(standing.groupBy("part", "word").agg(F.collect_list(F.struct("item", "offset", "length")).alias("items")), "item-words")
    size = wanted.agg(F.sum(F.size("items"))).first()[0] or 0
    wanted = wanted.select("part", "word", "items.item", "items.offset", "items.length")
    found = index.select("shard", "word", "places").join(copied_if_small(wanted, size), "word")
    sizes = index.filter("word IS NULL").select(F.col("shard").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "sizes")

    def look_up(found: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
        begins = _begins(np.array(sizes["sizes"].iloc[0], np.int64))
        places = [np.cumsum(unpacked(x)) for x in found["places"]]
        asked = found.assign(word=range(len(found)))[["word", "item", "offset", "length"]].explode(["item", "offset", "length"]).astype("int64")
        out = [pd.DataFrame({"shard": [], "doc": [], "item": [], "begin": [], "end": [], "exact": []})]
        for item, begin, end, exact in _matches(places, asked, passage, off):
            doc = np.searchsorted(begins, begin + off, "right") - 1  # a loose match may start before the first word
            last = begins[doc] + np.array(sizes["sizes"].iloc[0], np.int64)[doc]
            begin, end = np.maximum(begin, begins[doc]) - begins[doc], np.minimum(end, last) - begins[doc]
            out.append(pd.DataFrame({"shard": sizes["of"].iloc[0], "doc": doc, "item": item, "begin": begin, "end": end, "exact": exact}))
        return pd.concat(out[1:] or out)

    return found.groupBy("shard", "part").cogroup(sizes.groupBy("of", "part")).applyInPandas(look_up, _MATCHES)


def covered_words(matches: DataFrame) -> DataFrame:
    """How many words of each document, by ``shard`` and ``doc``, stand in any match; overlaps count once."""
    before = Window.partitionBy("shard", "doc").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))))
    return matches.withColumn("fresh", fresh).groupBy("shard", "doc").agg(F.sum("fresh").alias("n_hit"))
