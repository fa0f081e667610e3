"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has a bit for each bit of the shingles' 64-bit hashes, set if more than half of
them have it.  To find all pairs within ``distance`` bits, the bits are dealt into parts that get
thresholds of their own.  If the thresholds, each plus one, add up to ``distance`` plus one, then
a close pair must be within the threshold in some part.  Parts whose values tell fingerprints apart badly
get small thresholds or none: dynamic programming finds the cheapest ones from how many pairs
share each part's values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import saved
from marketmart.llm.components import components

SHINGLE = 4
DISTANCE = 4
BITS = 64


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[: len(words) - size] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[b:e], 42) for b, e in zip(begins, ends[size - 1 :].tolist())], "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print`` of each row; a null text counts as empty."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": [fingerprint(x, shingle) for x in batch["text"]]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(compute, "doc_id long, print long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bit_groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of even width, each grown from a bit by those most correlated with it."""
    free, groups = list(range(len(correlation))), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < len(correlation) // parts + (k < len(correlation) % parts):
            group.append(free.pop(int(np.argmax(correlation[np.ix_(group, free)].sum(axis=0)))))
        groups.append(group)
    return groups


def thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds whose sum, each plus one, is ``distance`` plus one; -1 leaves a part out.

    ``costs[part][t]`` is the cost of threshold ``t``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                option = (cost + (options[t] if t >= 0 else 0.0), [*chosen, t])
                grown[used + t + 1] = min(grown.get(used + t + 1, option), option)
        best = grown
    return best[distance + 1]


def _correlation(prints: DataFrame) -> np.ndarray:
    """How strongly each two bits go together over all fingerprints."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            raw = batch["print"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.column_stack([np.unpackbits(raw, axis=1, bitorder="little"), np.ones(len(raw))]).astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel()})

    cells = prints.mapInPandas(sums, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((BITS + 1) ** 2)
    total[cells["cell"]] = cells["n"]
    total = total.reshape(BITS + 1, BITS + 1) / max(1.0, total[-1])
    mean = total[-1, :BITS]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return np.abs(total[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread)


def _ball(width: int, radius: int) -> int:
    return sum(math.comb(width, k) for k in range(radius + 1))


def close_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs ``a < b`` of the distinct fingerprints ``print`` that differ in at most ``distance`` bits."""
    rows = max(1, prints.count())  # without a row all plans would cost the same, those with countless probes too
    # Narrow parts need no probing but let many pairs through: weigh one against the other.
    even = {
        parts: thresholds([[rows * _ball(BITS // parts, t) * (1 + rows / 2 ** (BITS // parts) / 16) for t in range(distance + 1)]] * parts, distance)[0]
        for parts in range(2, distance + 2)
    }
    groups = bit_groups(_correlation(prints), min(even, key=even.get))
    masks = [_signed(sum(1 << b for b in group)) for group in groups]
    parts = [F.struct(F.lit(k).alias("part"), F.col("print").bitwiseAND(F.lit(m)).alias("value")) for k, m in enumerate(masks)]
    index = prints.select(F.col("print").alias("b"), F.inline(F.array(*parts)))
    shared = index.groupBy("part", "value").count().groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
    pairs = {r["part"]: r["pairs"] for r in shared.collect()}  # a row for each part
    costs = [[_ball(len(g), t) * (rows + pairs.get(k, 0) / 16) for t in range(distance + 1)] for k, g in enumerate(groups)]
    chosen = thresholds(costs, distance)[1]

    probes = [
        F.struct(F.lit(k).alias("part"), F.col("print").bitwiseAND(F.lit(masks[k])).bitwiseXOR(F.lit(_signed(sum(1 << b for b in flipped)))).alias("value"))
        for k, limit in enumerate(chosen)
        for radius in range(limit + 1)
        for flipped in combinations(groups[k], radius)
    ]
    probing = prints.select(F.col("print").alias("a"), F.inline(F.array(*probes)))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return index.filter(F.col("part").isin([k for k, t in enumerate(chosen) if t >= 0])).join(
        probing, (index["part"] == probing["part"]) & (index["value"] == probing["value"]) & near
    ).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the least id reachable over close fingerprints.

    One row for each row of ``docs``.  Equal fingerprints are compared once, so copies of a
    text cost nothing but their own rows.  Rows without an id take part but name no component.
    """
    own = saved(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    pairs = close_pairs(saved(own.select("print").distinct(), "distinct-fingerprints"), distance)
    groups = components(pairs).select(F.col("node").alias("print"), F.col("component").alias("group"))
    grouped = own.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
