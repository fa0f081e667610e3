"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors of all their words.  A word whose presence depends on the
label weighs more, by as much as it depends.  An inverted index keeps each word's weights in all examples,
and its greatest weight in each block of examples.  Words that many examples hold are kept as full rows, and
one matrix product adds up their part of the cosines for many texts at once.  That part and the maxima of the
other words bound the cosine that a block can hold, so a search reads blocks from the best bound down and stops
when no block can beat the neighbours found: the result is exact.  The neighbours vote with weights that fall
with their distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import saved

_WORD = re.compile(r"[^\W\d_]+")
EXAMPLES = 8_000
NEIGHBOURS = 25
_SEEN = 5  # examples that must hold a word before its dependence on the label counts
_BLOCK = 64
_COMMON = 32  # words in one of so many examples are kept as full rows
_TEXTS = 128  # texts searched at once
_FIRST_BLOCKS = 8  # read before any can be ruled out; each later step reads up to four times as many


def words(text: str | None) -> Counter[str]:
    return Counter(_WORD.findall((text or "").lower()))


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of about ``most`` labelled documents, or of all that there are.

    The hash of a document's id decides whether it is among them.
    """
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `most` rows of two numbers


class WordWeights:
    """The words of the examples, each with a number and a weight."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.number = {word: k for k, word in enumerate(sorted(weights))}
        self.weights = np.array([weights[word] for word in self.number])

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and weights; both empty without a known word."""
        known = sorted((self.number[w], n) for w, n in counts.items() if w in self.number)
        terms, tf = np.array(known, np.int64).reshape(-1, 2).T
        return terms, (1 + np.log(tf)) * self.weights[terms]


def word_weights(examples: DataFrame) -> WordWeights:
    """Inverse document frequency times dependence on the label, for every word of the examples.

    The dependence is the chi-squared statistic of the word's presence and the label, 1 at least.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                found = Counter(word for text in texts for word in set(words(text)))
                yield pd.DataFrame({"word": list(found), "bad": [n * int(toxic) for n in found.values()], "n": list(found.values())})

    sides = examples.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
    total, share = sides["n"], (sides["bad"] or 0) / max(1, sides["n"])
    counts = examples.mapInPandas(count, "word string, bad long, n long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    found = counts.toArrow().to_pandas()
    expected = found["n"] * share
    spread = expected * (1 - share) * (1 - (found["n"] - 1) / max(1, total))
    known = (found["n"] >= _SEEN) & (spread > 0)
    dependence = ((found["bad"] - expected) ** 2 / spread.where(known, 1.0)).where(known, 1.0).clip(lower=1.0)
    weights = (np.log((1 + total) / (1 + found["n"])) + 1) * dependence
    return WordWeights(dict(zip(found["word"], weights.astype(float))))


def _spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all ranges with these begins and sizes, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class NeighbourIndex:
    """Exact search for the nearest examples, and their vote."""

    def __init__(self, known: WordWeights, ids: list[int], labels: list[float], vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.known = known
        self.prior = float(np.mean(labels)) if len(labels) else 0.0
        lengths = np.array([np.linalg.norm(values) for _, values in vectors])
        # A text without words is a vector of length 0, and the shortest vectors are its neighbours.
        shortest = [labels[k] for k in np.argsort(lengths, kind="stable")[:NEIGHBOURS]]
        self.without = (sum(shortest) + self.prior) / (len(shortest) + 1)
        rows = [((terms, values / (size or 1.0)), i, y) for (terms, values), size, i, y in zip(vectors, lengths, ids, labels)]
        # Examples with the same strongest words share blocks, which keeps the blocks' bounds tight.
        rows = sorted((r for r in rows if len(r[0][0])), key=lambda r: (r[0][0][np.argsort(-r[0][1])].tolist(), r[1]))
        self.ids, self.labels = [r[1] for r in rows], np.array([r[2] for r in rows], float)
        sizes = [len(terms) for (terms, _), _, _ in rows]
        terms = np.concatenate([np.zeros(0, np.int64), *(v[0] for v, _, _ in rows)])
        examples, weights = np.repeat(np.arange(len(rows)), sizes), np.concatenate([np.zeros(0), *(v[1] for v, _, _ in rows)])
        self.blocks = -(-len(rows) // _BLOCK)
        common = np.bincount(terms, minlength=len(known.weights)) * _COMMON >= max(1, len(rows))
        self.row = np.where(common, np.cumsum(common) - 1, -1)  # a common word's row, -1 for others
        full = common[terms]
        self.full = self.row[terms[full]], examples[full], weights[full]
        # Postings of the other words: their examples in order and their weights, and the greatest weight in each block.
        terms, examples, weights = terms[~full], examples[~full], weights[~full]
        order = np.argsort(terms, kind="stable")
        self.examples, self.weights = examples[order], weights[order]
        place, where = np.unique(terms[order] * max(self.blocks, 1) + self.examples // _BLOCK, return_inverse=True)
        self.highest = np.zeros(len(place))
        np.maximum.at(self.highest, where, self.weights)
        self.part_begins = np.append(0, np.cumsum(np.bincount(where, minlength=len(place))))  # a word's postings in one block
        self.in_block = place % max(self.blocks, 1)
        self.block_begins = np.searchsorted(place // max(self.blocks, 1), np.arange(len(known.weights) + 1))

    @cached_property
    def common(self) -> np.ndarray:
        """The common words' weights in all examples; made where texts are searched, as it is large."""
        table = np.zeros((self.row.max(initial=-1) + 1, self.blocks * _BLOCK))
        rows, examples, weights = self.full
        table[rows, examples] = weights
        return table

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], most: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector, places and cosines of the ``most`` nearest examples; of equally near ones the first."""
        for begin in range(0, len(vectors), _TEXTS):
            units = [(terms, values / (np.linalg.norm(values) or 1.0)) for terms, values in vectors[begin : begin + _TEXTS]]
            asked = np.zeros((len(units), len(self.common)))
            for row, (terms, values) in zip(asked, units):
                full = self.row[terms] >= 0
                row[self.row[terms[full]]] = values[full]
            for sums, (terms, values) in zip(asked @ self.common, units):
                rare = self.row[terms] < 0
                yield self._best(sums, terms[rare], values[rare], most)

    def _best(self, sums: np.ndarray, terms: np.ndarray, values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given the common words' part of all cosines and the other words."""
        sizes = self.block_begins[terms + 1] - self.block_begins[terms]
        parts, shares = _spread(self.block_begins[terms], sizes), np.repeat(values, sizes)
        blocks = self.in_block[parts]
        bounds = sums.reshape(-1, _BLOCK).max(axis=1) + np.bincount(blocks, shares * self.highest[parts], self.blocks)
        order = np.argsort(-bounds, kind="stable")
        order = order[: np.count_nonzero(bounds)]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, _FIRST_BLOCKS
        while done < len(order):
            least = cosines[-1] - 1e-12 if len(best) == most else 0.0
            batch = order[done : done + step]
            batch = batch[bounds[batch] >= least]
            if not len(batch):
                break
            done, step = done + step, step * 4
            read = np.zeros(self.blocks, bool)
            read[batch] = True
            chosen = np.flatnonzero(read[blocks])
            begins = self.part_begins[parts[chosen]]
            sizes = self.part_begins[parts[chosen] + 1] - begins
            postings = _spread(begins, sizes)
            found = sums * np.repeat(read, _BLOCK)
            found += np.bincount(self.examples[postings], np.repeat(shares[chosen], sizes) * self.weights[postings], len(sums))
            near = np.flatnonzero((found >= least) & (found > 0))
            if len(near) > most:  # only those that reach the last place, equals included
                near = near[found[near] >= np.partition(found[near], -most)[-most] - 1e-12]
            best, cosines = np.concatenate([best, near]), np.concatenate([cosines, found[near]])
            first = np.lexsort((best, -cosines.round(12)))[:most]
            best, cosines = best[first], cosines[first]
        return best, cosines

    def score(self, texts: Iterable[str | None]) -> Iterator[tuple[float, str]]:
        """For each text the weighted share of toxic neighbours, and the nearest ones as ``id:label:cosine``."""
        vectors = [self.known.vector(words(text)) for text in texts]
        for (terms, _), (places, cosines) in zip(vectors, self.nearest(vectors)):
            if not len(terms):
                yield self.without, ""
                continue
            votes = 1 / (1.05 - cosines)
            score = float((votes @ self.labels[places] + self.prior) / (votes.sum() + 1))
            yield score, ",".join(f"{self.ids[p]}:{self.labels[p]:.0f}:{c:.3f}" for p, c in zip(places[:3], cosines[:3]))


def build_index(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> NeighbourIndex:
    """The index over at most about ``most`` labelled documents; only their word counts come to the driver."""
    examples = saved(labelled_examples(docs, labels, most), "examples")
    known = word_weights(examples)
    shared = examples.sparkSession.sparkContext.broadcast(known)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [shared.value.vector(words(text)) for text in batch["text"]]
            yield batch[["doc_id", "toxic"]].assign(terms=[t for t, _ in vectors], weights=[w for _, w in vectors])

    schema = "doc_id long, toxic double, terms array<int>, weights array<double>"
    rows = examples.select(F.col("doc_id").cast("long"), F.col("toxic").cast("double"), "text").mapInPandas(project, schema)
    found = rows.orderBy("doc_id").toArrow().to_pandas()
    shared.unpersist()
    return NeighbourIndex(known, found["doc_id"].tolist(), found["toxic"].tolist(), list(zip(found["terms"], found["weights"])))


def score_documents(docs: DataFrame, index: NeighbourIndex, text: str = "text") -> DataFrame:
    """Add ``score``, ``predicted`` and ``evidence`` to each row, from its whole text.

    Texts without a word of the examples, empty and null ones included, get one score, from the examples
    with the least to them, and no evidence.  Columns that already have one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    rest = docs.drop("score", "predicted", "evidence")

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(list(shared.value.score(batch)), columns=["score", "evidence"])

    found = rest.withColumn("_found", F.pandas_udf(score, "score double, evidence string")(F.col(text)))
    return found.select(
        *rest.columns, "_found.score", (F.col("_found.score") >= 0.5).cast("int").alias("predicted"), "_found.evidence"
    )
