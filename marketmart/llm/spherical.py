"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it if their inner product exceeds a bound.  Close
vectors pass many filters together, others hardly any.  Directions are products of two random codes,
one for each half of the dimensions, so a vector finds all filters that it passes by going
through one code's words and looking up how far down the other's sorted list it may go.  Vectors
meet at their common filters, where their exact cosine decides.

The bound is the one at which random pairs just close enough to be linked miss each other as
seldom as wanted, whatever the number of filters.  A vector that exceeds no bound passes its best filter.
Equal vectors are one vector with a number of copies, so copies add no comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import saved
from marketmart.llm.components import components

COSINE = 0.93
RECALL = 0.999  # share of the pairs at exactly the least cosine that meet; closer ones meet more often
_TRIALS = 2000  # random pairs that set the bound
_BEST = 128  # code words of each half tried for a pair
_MEETING = 1500  # vectors compared in one piece
_COMMON = 1000  # a vector with more copies than this part of the rows is common; there are fewer such vectors than this


def random_pairs(size: int, count: int, cosine: float, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in all directions, and for each another one at this cosine."""
    one, other = random.standard_normal((2, count, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    return one, cosine * one + math.sqrt(max(0.0, 1 - cosine**2)) * other


def code_words(rows: int) -> int:
    """Words for each half of the dimensions: filters keep pace with the vectors."""
    return 1 << max(4, math.ceil(math.log2(max(rows, 2)) / 2) - 1)


class ProductCode:
    """Filters for vectors of ``size`` dimensions; ``words`` code words for each half."""

    def __init__(self, size: int, words: int, cosine: float = COSINE, recall: float = RECALL) -> None:
        random = np.random.default_rng(size)
        self.cut = size // 2
        self.codes = []
        for width in (self.cut, size - self.cut):
            code = random.standard_normal((words, width)) if width else np.zeros((words, 0))
            self.codes.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-300) * math.sqrt(width / size))
        # Turning all vectors alike makes any two of them a random pair, however the table's vectors are spread.
        self.turn = np.linalg.qr(random.standard_normal((size, size)))[0]
        meeting = [self._highest_common(np.stack(pair)) for pair in zip(*random_pairs(size, _TRIALS, cosine, random))]
        self.bound = float(np.quantile(meeting, 1 - recall, method="lower")) - 1e-9

    def _highest_common(self, pair: np.ndarray) -> float:
        """The highest bound at which both vectors pass one filter, or slightly less: only the best words are tried."""
        halves = []
        for code, part in zip(self.codes, (pair[:, : self.cut], pair[:, self.cut :])):
            products = part @ code.T
            halves.append(products[:, np.argsort(-products.sum(axis=0))[:_BEST]])
        return (halves[0][:, :, None] + halves[1][:, None, :]).min(axis=0).max()

    def passed(self, vector: np.ndarray) -> np.ndarray:
        """The numbers of all filters whose inner product with the unit vector exceeds the bound, ascending; the best one if none does."""
        left, right = self.codes[0] @ vector[: self.cut], self.codes[1] @ vector[self.cut :]
        order = np.argsort(-right)
        if left.max() + right[order[0]] <= self.bound:
            return np.array([left.argmax() * len(right) + order[0]])
        rows = np.flatnonzero(left + right[order[0]] > self.bound)
        depth = np.searchsorted(-right[order], left[rows] - self.bound, "left")
        found = [row * len(right) + order[:n] for row, n in zip(rows.tolist(), depth.tolist())]
        return np.sort(np.concatenate([*found, np.zeros(0, np.int64)])).astype(np.int64)


@cache
def _product_code(size: int, words: int, cosine: float, recall: float) -> ProductCode:
    return ProductCode(size, words, cosine, recall)


def _unit(vector: object) -> np.ndarray | None:
    """The vector with length 1 in double precision; None if it is null, zero or not finite."""
    if vector is None:
        return None
    values = np.array([np.nan if x is None else x for x in vector], np.float64)
    size = np.linalg.norm(values)
    return values / size if len(values) and np.isfinite(size) and size > 0 else None


def _meet(number: int, ids: np.ndarray, copies: np.ndarray, parts: np.ndarray, vectors: np.ndarray, passed: list[np.ndarray], cosine: float) -> pd.DataFrame | None:
    """Links among vectors that share filter ``number``: per vector how many are counted here, and the least linked one.

    A link to a vector counts once for each of its copies.
    A pair that shares several filters is counted at the first of them.  Vectors of two parts are
    compared between the parts; those of one part with each other.
    """
    close = vectors @ vectors.T >= cosine
    if (parts != parts[0]).any():
        close &= parts[:, None] != parts[None, :]
    np.fill_diagonal(close, False)
    if not close.any():
        return None
    linked = close.any(axis=1)
    close, ids, copies = close[np.ix_(linked, linked)], ids[linked], copies[linked]
    passed = [p[: np.searchsorted(p, number)] for p, x in zip(passed, linked) if x]
    earlier, where = np.unique(np.concatenate(passed), return_inverse=True)
    table = np.zeros((len(ids), max(1, len(earlier))), np.float32)
    table[np.repeat(np.arange(len(ids)), [len(p) for p in passed]), where] = 1
    counted = (close & (table @ table.T == 0)) @ copies
    least = np.arange(len(ids))  # ids are ascending
    while True:
        nearer = np.minimum(least, np.where(close, least[None, :], len(ids)).min(axis=1))
        nearer = nearer[nearer]
        if (nearer == least).all():
            return pd.DataFrame({"vec_id": ids, "links": counted, "least": ids[least]})
        least = nearer


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors are compared if their labels are equal
    and not null and their sizes agree.  Null, zero and non-finite vectors link with nothing.  Ids are
    taken to be unique; a repeated row counts as one vector.  Equal vectors are always
    linked, and pairs at exactly ``cosine`` with probability ``recall``.
    """
    rows = vectors.count()
    words = code_words(rows)

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [_unit(vector) for vector in batch["embedding"]]
            batch["size"] = [0 if unit is None else len(unit) for unit in units]
            batch["unit"] = [b"" if unit is None else unit.tobytes() for unit in units]
            yield batch.loc[batch["size"] > 0, ["vec_id", "label", "size", "unit"]]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [np.frombuffer(unit) for unit in batch["unit"]]
            codes = [_product_code(len(unit), words, cosine, recall) for unit in units]
            yield batch.assign(passed=[code.passed(code.turn @ unit) for code, unit in zip(codes, units)])

    compared = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").dropna(subset=["vec_id", "label"])
    units = saved(compared.mapInPandas(normalise, "vec_id long, label string, size int, unit binary"), "unit-vectors")
    different = units.groupBy("label", "size", "unit").agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies"))
    schema = "label string, size int, unit binary, vec_id long, copies long, passed array<int>"
    decoded = saved(different.mapInPandas(decode, schema), "passed-filters")
    # At each filter, the ones before it tell whether a pair has met already.
    at_filter = decoded.select("*", F.posexplode("passed").alias("before", "filter")).withColumn("passed", F.slice("passed", F.lit(1), F.col("before")))
    key = ["label", "size", "filter"]
    # A filter that very many vectors pass is dealt into parts, each two of which meet in a task of their own.
    crowded = saved(at_filter.groupBy(*key).count().filter(F.col("count") > _MEETING), "crowded-filters")
    crowded = crowded.withColumn("parts", F.ceil(F.col("count") * 2 / _MEETING).cast("int")).drop("count")
    part = F.pmod(F.xxhash64("vec_id"), F.coalesce("parts", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    dealt = (
        at_filter.join(crowded, key, "left")
        .withColumn("part", part)
        .withColumn("other", F.explode(others))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .select(*key, "low", "high", "part", "vec_id", "copies", "unit", "passed")
    )

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = [*key, "low", "high"]
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            changes = (batch[place] != batch[place].shift()).any(axis=1).to_numpy()
            begins = np.flatnonzero(changes)
            yield from _meetings(batch, begins, cosine)
            held = batch.iloc[begins[-1] :] if len(begins) else None
        if held is not None and len(held):
            yield from _meetings(held.reset_index(drop=True), np.array([0, len(held)]), cosine)

    links = saved(
        dealt.repartition(*key, "low", "high").sortWithinPartitions(*key, "low", "high", "vec_id")
        .mapInPandas(meet, "vec_id long, links long, least long"),
        "vector-links",
    )
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(links.select("vec_id", "least")).select(F.col("node").alias("vec_id"), F.col("component").alias("component_id"))
    linked = (
        decoded.select("label", F.md5("unit").alias("digest"), "vec_id", "copies")
        .join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            "label",
            "digest",
            "copies",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    own = F.coalesce("component_id", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(_of_each_copy(units, saved(linked, "linked-vectors"), rows), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))
    )


def _of_each_copy(units: DataFrame, linked: DataFrame, rows: int) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector, from those of its first copy.

    Vectors with very many copies are few, so their results go to the copies where these are.
    """
    key = ["label", "digest"]
    copies = units.select("vec_id", "label", F.md5("unit").alias("digest"))
    common = F.col("copies") * _COMMON > rows
    few = F.broadcast(linked.filter(common))  # less than _COMMON rows
    found = copies.join(few, key).unionByName(copies.join(few, key, "left_anti").join(linked.filter(~common), key))
    return found.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))


def _meetings(batch: pd.DataFrame, begins: np.ndarray, cosine: float) -> Iterator[pd.DataFrame]:
    """The links of all filters that are complete: from each begin to the next."""
    ids, copies, parts = batch["vec_id"].to_numpy(), batch["copies"].to_numpy(), batch["part"].to_numpy()
    filters, units, passed = batch["filter"].to_numpy(), batch["unit"].to_numpy(), batch["passed"].to_numpy()
    found = []
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if end - begin > 1:
            vectors = np.frombuffer(b"".join(units[begin:end])).reshape(end - begin, -1)
            order = slice(begin, end)
            links = _meet(filters[begin], ids[order], copies[order], parts[order], vectors, list(passed[order]), cosine)
            if links is not None:
                found.append(links)
    if found:
        yield pd.concat(found)
