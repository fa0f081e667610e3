"""Ranked search: the documents that best match each query, by weighted words.

The index is a table with one row for each word and block of documents of a shard.  A row packs the documents that
have the word with what the word adds to their scores, and tells the largest such addition.  A search adds up these
maxima.  In each shard, words whose maxima together cannot lift a document among the best so far are not essential:
only documents with another word are looked at, and as long as the maxima of their block leave them a chance.  The
rest is never unpacked.  The best documents of all shards are then merged.

A word adds more the rarer it is, the more often a document has it and the shorter the document is.  All additions are
whole numbers, so scores do not depend on the order of adding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import saved
from marketmart.llm.shards import Shard, copied_if_small, index_shards, packed, slices, unpacked, words

BLOCK = 1024  # documents
BEST = 50
_TOGETHER = 2000  # queries that one task answers at once

_INDEX = "shard long, word binary, block int, n long, most long, held binary, ids array<long>"


@dataclass
class SearchIndex:
    """The stored index, the number of documents with any word, and of those in a block."""

    rows: DataFrame
    documents: int
    block: int


def _sizes(docs: DataFrame, text: str) -> tuple[int, int]:
    """How many documents have any word, and how many words all have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = total = 0
        for batch in batches:
            for body in batch.column(0):
                found = len(words(body.as_py()))
                documents, total = documents + (found > 0), total + found
        yield pa.RecordBatch.from_pydict({"documents": [documents], "words": [total]})

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "documents long, words long")
    row = counted.agg(F.sum("documents"), F.sum("words")).first()
    return row[0] or 0, row[1] or 0


def shares(times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a word adds to a document's score before its weight, in millionths.

    The word stands ``times`` times among the document's ``length`` words; ``documents`` have ``total`` words.
    """
    return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * length * documents // total))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block: int = BLOCK) -> SearchIndex:
    """Index the words of all documents; a null text has none."""
    documents, total = _sizes(docs, text)

    def rows(shard: Shard) -> pa.RecordBatch:
        # Documents are numbered by their ids, those without one last, so that of equal scores the least number wins.
        order = sorted(range(len(shard.ids)), key=lambda k: (shard.ids[k] is None, shard.ids[k] or 0))
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        sizes = np.array(shard.sizes, np.int64)
        held, times = np.unique(shard.found() << 32 | np.repeat(number, sizes), return_counts=True)
        word, doc = held >> 32, held & 0xFFFFFFFF
        added = shares(times, sizes[order][doc], documents, total)
        first = np.flatnonzero(np.diff(word * (len(order) // block + 1) + doc // block, prepend=-1))
        gaps = np.diff(doc, prepend=0)
        gaps[first] = doc[first] % block
        data, ends = packed(np.column_stack([gaps, added]).ravel())
        last = np.append(first, len(held))[1:]
        # A row without a word has the ids.
        columns = [
            pa.array(np.full(len(first) + 1, shard.number)),
            pa.concat_arrays([shard.vocabulary().take(pa.array(word[first])), pa.nulls(1, pa.binary())]),
            pa.array(np.append(doc[first] // block, 0).astype(np.int32)),
            pa.array(np.append(last - first, 0)),
            pa.array(np.append(np.maximum.reduceat(added, first) if len(first) else [], 0).astype(np.int64)),
            pa.concat_arrays([slices(data, ends[2 * last - 1]), pa.nulls(1, pa.binary())]),
            pa.concat_arrays([pa.nulls(len(first), pa.list_(pa.int64())), pa.array([[shard.ids[k] for k in order]], pa.list_(pa.int64()))]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["shard", "word", "block", "n", "most", "held", "ids"])

    return SearchIndex(saved(index_shards(docs, doc_id, text, rows, _INDEX), "search-index"), documents, block)


class ShardSearch:
    """The blocks of one shard that hold query words; each is unpacked once at most, when a query needs it.

    ``bounds[word, block]`` is the largest addition of a word in a block, its weight included.
    """

    def __init__(self, bounds: np.ndarray, weights: np.ndarray, held: dict[tuple[int, int], bytes], size: int = BLOCK):
        self.bounds, self.weights, self._held, self._size = bounds, weights, held, size
        self._open: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def additions(self, word: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of the block that have the word, counted from its start, and what it adds to their scores."""
        if (word, block) not in self._open:
            pairs = unpacked(self._held[word, block]).reshape(-1, 2)
            self._open[word, block] = np.cumsum(pairs[:, 0]), pairs[:, 1] * self.weights[word]
        return self._open[word, block]

    def best(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` documents with the highest scores above 0 for a query of distinct words, and their scores."""
        bounds = self.bounds[query]
        order = np.argsort(bounds.max(axis=1), kind="stable")
        query, bounds = query[order], bounds[order]
        reach = np.cumsum(bounds.max(axis=1))  # what the first words can add together
        docs, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        hopes = bounds.sum(axis=0)
        for block in np.argsort(-hopes, kind="stable").tolist():
            if hopes[block] < least:
                break
            essential = int(np.searchsorted(reach, least))
            found = np.zeros(self._size, np.int64)
            for k in np.flatnonzero(bounds[essential:, block]) + essential:
                at, added = self.additions(int(query[k]), block)
                found[at] += added
            candidates = np.flatnonzero(found)
            left = int(bounds[:essential, block].sum())
            for k in np.flatnonzero(bounds[:essential, block])[::-1]:
                candidates = candidates[found[candidates] + left >= least]
                if not len(candidates):
                    break
                at, added = self.additions(int(query[k]), block)
                more = np.zeros(self._size, np.int64)
                more[at] = added
                found[candidates] += more[candidates]
                left -= int(bounds[k, block])
            candidates = candidates[found[candidates] >= least]
            if len(candidates):
                docs, scores = np.append(docs, candidates + block * self._size), np.append(scores, found[candidates])
                kept = np.lexsort([docs, -scores])[:most]
                docs, scores = docs[kept], scores[kept]
                least = max(1, int(scores[-1])) if len(docs) == most else 1
        return docs, scores


def _answers(index: pd.DataFrame, size: int, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The best documents of a shard for each query that shares a word with it."""
    word, names = pd.factorize(index["word"])
    first = np.unique(word, return_index=True)[1]
    weights = index["weight"].to_numpy()[first]
    bounds = np.zeros((len(names), index["block"].max() + 1), np.int64)
    bounds[word, index["block"]] = index["most"] * index["weight"]
    shard = ShardSearch(bounds, weights, dict(zip(zip(word.tolist(), index["block"].tolist()), index["held"])), size)
    queries = index["queries"].iloc[first]
    query, having = np.concatenate(queries.tolist()), np.repeat(np.arange(len(names)), queries.map(len))
    order = np.argsort(query, kind="stable")
    begins = np.flatnonzero(np.diff(query[order], prepend=-1))
    for number, asked in zip(query[order][begins].tolist(), np.split(having[order], begins[1:])):
        yield number, *shard.best(asked, most)


def search(index: SearchIndex, queries: DataFrame, most: int = BEST, query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``most`` best documents for each query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    Only documents with a score above 0 are found.  Of equal scores the smaller id comes first, no id last.
    Each row of ``queries`` is a query of its own, also if it repeats another or has no id.
    """
    asked = saved(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id).alias("_id"), F.col(text).alias("text")), "queries")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame({"query": batch["query"], "word": [list(dict.fromkeys(words(x))) for x in batch["text"]]})
            yield found.explode("word").dropna()

    parts, size = asked.count() // _TOGETHER + 1, index.block
    pairs = asked.mapInPandas(split, "query long, word binary").withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))
    wanted = saved(pairs.groupBy("part", "word").agg(F.collect_list("query").alias("queries")), "query-words")
    asking = wanted.agg(F.sum(F.size("queries"))).first()[0] or 0
    distinct = copied_if_small(wanted.select("word").distinct(), asking)
    having = index.rows.select("word", "n").join(distinct, "word").groupBy("word").agg(F.sum("n").alias("having"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("having") + 1)))
    weighted = saved(wanted.join(having.select("word", weight.alias("weight")), "word"), "weighted-words")
    found = index.rows.drop("ids").join(copied_if_small(weighted, asking), "word")
    ids = index.rows.filter("word IS NULL").select(F.col("shard").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "ids")

    def answer(found: pd.DataFrame, ids: pd.DataFrame) -> pd.DataFrame:
        names, answers = pd.array(ids["ids"].iloc[0], "Int64"), _answers(found, size, most) if len(found) else ()
        best = [pd.DataFrame({"query": query, "doc_id": names[docs], "score": scores}) for query, docs, scores in answers]
        return pd.concat([pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="Int64"), *best])

    best = found.groupBy("shard", "part").cogroup(ids.groupBy("of", "part")).applyInPandas(answer, "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = best.withColumn("rank", place).filter(F.col("rank") <= most)
    return ranked.join(asked.select("query", "_id"), "query").select(F.col("_id").alias(query_id), "rank", "doc_id", "score")
