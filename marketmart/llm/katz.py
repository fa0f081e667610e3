"""Log-probabilities of texts by a Katz backoff model of words and word pairs.

A word after another has its discounted share of what followed that word in training.  If training
never saw the pair, the word's own discounted share of all tokens counts, times a backoff weight that
makes the probabilities after each word sum to one.  What the Good-Turing discounts free among
single words is the probability of a word that training never saw.

Both tables grow with the corpus and stay spread over the cluster.  Words are numbered from the most
frequent one down, so the list of how many words have each count tells a number's count.  Each
share of the documents sends its distinct pairs to the parts of the pair table, which are dealt by
first word, and gets their counts in the whole training text back in the same order.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import saved

SHARE_CHARS = 8_000_000  # about how much text one share of the documents has
END = b""  # the token behind a text's last word, and the history of its first
_TURING = 5  # counts up to this one are discounted


def tokens(text: str | None) -> list[bytes]:
    """The words between ASCII blanks with A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def turing_discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """What part of a count 1, 2, ... is kept, after Good and Turing as Katz scales it; 1 beyond.

    Where the counts of counts are too irregular to give a part between 0 and 1, half a count is taken off.
    """
    n = [counts_of_counts.get(r, 0) for r in range(_TURING + 2)]
    over = (_TURING + 1) * n[_TURING + 1] / n[1] if n[1] else 0.0
    kept = []
    for r in range(1, _TURING + 1):
        part = ((r + 1) * n[r + 1] / (r * n[r]) - over) / (1 - over) if n[r] and over != 1 else 0.0
        kept.append(part if 0 < part < 1 else 1 - 0.5 / r)
    return [*kept, 1.0]


def _discounted(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, _TURING + 1)] * counts


def pair_chances(
    counts: np.ndarray, before: np.ndarray, few: np.ndarray, covered: np.ndarray, own: np.ndarray, discounts: list[float]
) -> np.ndarray:
    """The probability of each pair's second word after its first.

    ``counts`` and ``before`` are the training counts of the pair and of its first word, ``own`` the second
    word's probability by itself.  Of the words that followed the first one in training, ``few`` tells how
    many did so once, twice, ... and ``covered`` the sum of their own probabilities.
    """
    lost = few @ (np.arange(1, _TURING + 1) * (1 - np.array(discounts[:_TURING])))
    total = before + (lost == 0)  # where no follower is discounted, one count more leaves something for others
    left = np.where(lost == 0, 1.0, lost) / total
    return np.where(counts > 0, _discounted(counts, discounts) / total, own * left / (1 - covered))


@dataclass
class WordCounts:
    """Training counts and probabilities by word number; ``size`` stands for all words that training never saw."""

    ends: np.ndarray  # the number behind the last word with each count
    counts: np.ndarray  # descending, and 0 for unseen words
    chances: np.ndarray
    total: int
    size: int

    @classmethod
    def of(cls, counts_of_counts: dict[int, int]) -> WordCounts:
        counts = np.array(sorted(counts_of_counts, reverse=True), np.int64)
        words = np.array([counts_of_counts[n] for n in counts.tolist()], np.int64)
        total = int(counts @ words)
        chances = _discounted(counts, turing_discounts(counts_of_counts)) / (total + 1)  # one token more: some is always left
        return cls(np.cumsum(words), np.append(counts, 0), np.append(chances, 1 - chances @ words), total, int(words.sum()))

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """Where ``counts`` and ``chances`` have these words."""
        return np.searchsorted(self.ends, numbers, "right")

    def split(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of both words of each pair."""
        return np.divmod(pairs, self.size + 1)

    def frequent(self, parts: int) -> int:
        """How many words, the first ones, are each more than an even part of all tokens."""
        return int(self.ends[np.flatnonzero(self.counts[:-1] * parts > self.total)].max(initial=0))

    def part(self, pairs: np.ndarray, parts: int) -> np.ndarray:
        """The part of the pair table that has each pair: one for each first word, but all for frequent and unseen ones."""
        first, _ = self.split(pairs)
        key = np.where((first < self.frequent(parts)) | (first == self.size), pairs, first).astype(np.uint64)
        return ((key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers or doubles with all their first bytes together, then all second ones, and so on, compressed."""
    return zlib.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _distinct_pairs(numbers: np.ndarray, words: WordCounts, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a share in the order of their parts, the part of each, and which pair ends at each token.

    Each text ends with the end token, so the token before a text's first word is right, too.
    """
    pairs, where = np.unique(np.roll(numbers, 1) * (words.size + 1) + numbers, return_inverse=True)
    part = words.part(pairs, parts)
    order = np.argsort(part, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return pairs[order], part[order], place[where]


def _own_firsts(pairs: np.ndarray, words: WordCounts, parts: int) -> np.ndarray:
    """The first words, each once and in order, whose pairs are all in one part."""
    first = np.unique(words.split(pairs)[0])
    return first[(first >= words.frequent(parts)) & (first < words.size)]


def _followers(pairs: np.ndarray, counts: np.ndarray, words: WordCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first words of distinct pairs, and ``few`` and ``covered`` of each as ``pair_chances`` takes them."""
    first, second = words.split(pairs)
    firsts, at = np.unique(first, return_inverse=True)
    rare = (counts > 0) & (counts <= _TURING)
    few = np.bincount(at[rare] * _TURING + counts[rare] - 1, minlength=len(firsts) * _TURING).reshape(-1, _TURING)
    covered = np.bincount(at, words.chances[words.place(second)] * (counts > 0), len(firsts))
    return firsts, few, covered


def count_shares(docs: DataFrame, text: str = "text", share_chars: int = SHARE_CHARS) -> int:
    """How many shares the documents are dealt into: more text makes more shares, not larger ones."""
    return (docs.agg(F.sum(F.length(text))).first()[0] or 0) // share_chars + 1


def _word_table(rows: DataFrame, shares: int) -> DataFrame:
    """Each word with its training count ``n``, the shares of the documents that have it, and its ``number``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Counter[bytes]] = {}
        for batch in batches:
            for share, body, counts in zip(batch["share"], batch["text"], batch["training"]):
                words = found.setdefault(share, Counter())
                words.update(tokens(body) if counts else dict.fromkeys(tokens(body), 0))
        for share, words in found.items():
            yield pd.DataFrame({"share": share, "word": list(words), "n": list(words.values())})

    by_share = rows.repartition(shares, "share").mapInPandas(count, "share int, word binary, n long")
    counted = by_share.groupBy("word").agg(F.sum("n").alias("n"), F.collect_set("share").alias("shares"))
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = counted.repartitionByRange(ranges, F.desc("n"), F.xxhash64("word")).sortWithinPartitions(F.desc("n"))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    table = saved(ordered.select("word", "n", "shares", F.spark_partition_id().alias("range"), row.alias("row")), "words")
    sizes = {r["range"]: r["count"] for r in table.groupBy("range").count().collect()}
    begins = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=0)))]).tolist()
    return table.withColumn("number", F.element_at(F.array(*map(F.lit, begins)), F.col("range") + 1) + F.col("row"))


def score(
    docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", share_chars: int = SHARE_CHARS
) -> DataFrame:
    """Score every document by a model of those for which ``training`` holds.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (add-one single words) and ``score``, both log10 probabilities of the whole text.  A null text
    counts as empty, and repeated rows count as often as they stand.
    """
    shares = count_shares(docs, text, share_chars)
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    ).withColumn("share", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shares)).cast("int"))
    table = _word_table(rows, shares)
    # No more different counts than the root of twice the tokens.
    words = WordCounts.of({r["n"]: r["count"] for r in table.filter("n > 0").groupBy("n").count().collect()})

    def number(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """One row for the share: its documents, and the numbers of all their tokens."""
        place = dict(zip(found["word"], np.minimum(found["number"], words.size).tolist()))
        sizes = [len(tokens(body)) for body in docs["text"]]
        numbers = np.fromiter(map(place.__getitem__, chain.from_iterable(map(tokens, docs["text"]))), np.int64, sum(sizes))
        ids = [None if pd.isna(x) else int(x) for x in docs["doc_id"]]
        return pd.DataFrame(
            {"share": docs["share"].iloc[:1], "ids": [ids], "training": [docs["training"].tolist()], "sizes": [sizes], "numbers": [_packed(numbers)]}
        )

    by_share = table.select(F.explode("shares").alias("share"), "word", "number").groupBy("share")
    schema = "share int, ids array<long>, training array<boolean>, sizes array<long>, numbers binary"
    numbered = saved(rows.groupBy("share").cogroup(by_share).applyInPandas(number, schema), "numbered-texts")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each share's distinct pairs and their training counts, one row for each part of the pair table."""
        for batch in batches:
            for share, training, sizes, numbers in zip(batch["share"], batch["training"], batch["sizes"], batch["numbers"]):
                pairs, part, where = _distinct_pairs(_unpacked(numbers), words, shares)
                counts = np.bincount(where, np.repeat(training, sizes), len(pairs)).astype(np.int64)
                begins = np.flatnonzero(np.diff(part, prepend=-1))
                out = [
                    (part[b], share, _packed(np.diff(pairs[b:e], prepend=0)), _packed(counts[b:e]))
                    for b, e in zip(begins.tolist(), [*begins[1:].tolist(), len(pairs)])
                ]
                yield pd.DataFrame(out, columns=["part", "share", "pairs", "counts"])

    def count(sent: pd.DataFrame) -> pd.DataFrame:
        """Answers to all shares, and a row without a share for what all parts add up."""
        asked = [np.cumsum(_unpacked(x)) for x in sent["pairs"]]
        pairs, where = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(where, np.concatenate([_unpacked(x) for x in sent["counts"]])).astype(np.int64)
        firsts, few, covered = _followers(pairs, counts, words)
        part, out, begin = sent["part"].iloc[0], [], 0
        for share, own in zip(sent["share"], asked):
            at = np.searchsorted(firsts, _own_firsts(own, words, shares))
            out.append((part, share, _packed(counts[where[begin : begin + len(own)]]), _packed(few[at].ravel()), _packed(covered[at])))
            begin += len(own)
        frequent = np.searchsorted(firsts, words.frequent(shares))
        sums = np.zeros((words.frequent(shares), _TURING + 1))
        sums[firsts[:frequent]] = np.column_stack([few, covered])[:frequent]
        seen = np.bincount(np.minimum(counts, _TURING + 2), minlength=_TURING + 3)
        out.append((part, None, _packed(seen), _packed(sums[:, :-1].astype(np.int64).ravel()), _packed(sums[:, -1].copy())))
        return pd.DataFrame(out, columns=["part", "share", "counts", "few", "covered"]).astype({"share": "Int32"})

    sent = numbered.mapInPandas(send, "part int, share int, pairs binary, counts binary")
    answers = saved(sent.groupBy("part").applyInPandas(count, "part int, share int, counts binary, few binary, covered binary"), "pair-counts")
    seen = np.zeros(_TURING + 3, np.int64)
    frequent_few, frequent_covered = np.zeros((words.frequent(shares), _TURING), np.int64), np.zeros(words.frequent(shares))
    for r in answers.filter("share is null").toLocalIterator():
        seen += _unpacked(r["counts"])
        frequent_few += _unpacked(r["few"]).reshape(-1, _TURING)
        frequent_covered += _unpacked(r["covered"], np.float64)
    discounts = turing_discounts(dict(enumerate(seen[: _TURING + 2].tolist())))

    def add_up(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers, text = answers.sort_values("part"), texts.iloc[0]
        numbers = _unpacked(text["numbers"])
        pairs, part, where = _distinct_pairs(numbers, words, shares)
        first, second = words.split(pairs)
        # Followers of frequent words, of the share's other words as the parts tell them, and of unseen ones: none.
        begins = np.flatnonzero(np.diff(part, prepend=-1))
        told = [_own_firsts(x, words, shares) for x in np.split(pairs, begins[1:])]
        known = np.concatenate([np.arange(len(frequent_few)), *told, [words.size]])
        few = np.concatenate([frequent_few, *(_unpacked(x).reshape(-1, _TURING) for x in answers["few"]), np.zeros((1, _TURING), np.int64)])
        covered = np.concatenate([frequent_covered, *(_unpacked(x, np.float64) for x in answers["covered"]), [0.0]])
        order = np.argsort(known)
        at = order[np.searchsorted(known, first, sorter=order)]
        counts = np.concatenate([_unpacked(x) for x in answers["counts"]])
        before, own = words.counts[words.place(first)], words.chances[words.place(second)]
        chances = np.log10(pair_chances(counts, before, few[at], covered[at], own, discounts))

        begins = np.cumsum([0, *text["sizes"][:-1]])
        base = np.log10((words.counts + 1) / (words.total + words.size + 1))[words.place(numbers)]
        return pd.DataFrame(
            {
                "doc_id": pd.array(text["ids"], "Int64") if None in text["ids"] else text["ids"],
                "training": text["training"],
                "n_tokens": text["sizes"],
                "n_known": np.add.reduceat((numbers < words.size).astype(np.int64), begins),
                "train_tokens": words.total,
                "base_score": np.add.reduceat(base, begins),
                "score": np.add.reduceat(chances[where], begins),
            }
        )

    schema = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return numbered.groupBy("share").cogroup(answers.filter("share is not null").groupBy("share")).applyInPandas(add_up, schema)
