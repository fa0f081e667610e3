"""Language identification by rank-order n-gram profiles.

A profile lists a text's most frequent character n-grams (one to three characters,
with blanks around words) in order of frequency.  A document gets the language whose
profile is nearest by out-of-place distance: how far each n-gram of the document
stands from its place in the language's profile, with a fixed penalty for n-grams
that the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
PROFILE_SIZE = 400
SAMPLE_ROWS = 4000
_BITS = 21  # a code point fits in 21 bits, three of them in a long
_BLANK = 32
_LAST = (1 << _BITS) - 1
_BLOCK = 1 << 20  # characters counted at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams, as packed code points, and their counts.

    Very long texts are counted in pieces, whose borders count as word breaks.
    """
    pieces = [_piece_counts(text[k : k + _BLOCK]) for k in range(0, max(len(text), 1), _BLOCK)]
    return pieces[0] if len(pieces) == 1 else reduce(_add, pieces)


def _piece_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(f" {text.lower()}    ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    blank = ~_letters()[codes]
    codes[blank] = _BLANK
    blank[:-1] &= blank[1:]  # of several blanks the last stays, and three at the end
    blank[-3:] = False
    codes = codes[~blank]
    triples = np.sort((codes[:-2] << 2 * _BITS) | (codes[1:-1] << _BITS) | codes[2:])
    grams, counts = [], []
    for shift in (0, _BITS, 2 * _BITS):  # the first two and the first character stay in order
        shorter = triples >> shift
        last = np.append(np.flatnonzero(shorter[1:] != shorter[:-1]), len(shorter) - 1)
        grams.append(shorter[last])
        counts.append(np.diff(last, prepend=-1))
    grams, counts = np.concatenate(grams), np.concatenate(counts)
    return grams[grams != _BLANK], counts[grams != _BLANK]


def _add(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    grams, where = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return grams, np.bincount(where, weights=np.concatenate([a[1], b[1]])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties keep their order."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")][:size]


def language_profiles(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    size: int = PROFILE_SIZE,
    sample_rows: int = SAMPLE_ROWS,
) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, most frequent first.

    They are counted on about ``sample_rows`` whole documents of each language, or on all that
    there are; the hash of a document's id decides whether it is among them.  Rows without a
    text or a language teach nothing.  Only the profiles come to the driver: ``size`` numbers
    for each language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                grams, counts = ngram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": name, "gram": grams, "n": counts})

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("draw")).dropna()
    shares = known.groupBy("lang").agg((F.lit(float(sample_rows)) / F.count("*")).alias("share"))  # a row per language
    known = known.join(F.broadcast(shares), "lang").filter(F.pmod("draw", F.lit(1 << 20)) < F.col("share") * (1 << 20))
    totals = known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).filter(F.col("place") <= size).select("lang", "gram", "place").toPandas()
    top = top.sort_values(["lang", "place"])
    return {name: rows["gram"].to_numpy() for name, rows in top.groupby("lang")}


class ProfileClassifier:
    """Compares texts with language profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> None:
        self.names = sorted(profiles)
        self.size = size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
        self.places = np.full((len(self.grams), len(self.names)), -1, np.int64)
        for k, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language (ties: the first by name) and a likeness from 0 to 1."""
        if not text or not self.names:
            return UNDETERMINED, 0.0
        grams, counts = ngram_counts(text)
        if not (grams <= _LAST).any():  # single letters
            return UNDETERMINED, 0.0
        own = ranked(grams, counts, self.size)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.places[at], -1)
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(own))[:, None]))
        distance = apart.mean(axis=0) / self.size
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best])


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each document, from its whole text.

    A null text, or one without a letter, gets ``und`` and 0.  Repeated rows stay, and
    columns that already have one of the two names are replaced.
    """
    classifier = ProfileClassifier(profiles, size)
    rest = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [classifier.predict(x) for x in batch[text]]
            batch["lang_pred"] = [x[0] for x in found]
            batch["score"] = np.array([x[1] for x in found], float)
            yield batch

    schema = StructType([*rest.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rest.mapInPandas(predict, schema)
