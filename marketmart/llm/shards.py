"""Documents cut into shards whose words are numbered, the base of both word indexes.

A shard holds whole documents of one task's input and ends once it has enough words, so its size does not
grow with the corpus; only the number of shards does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_WORDS = 4_000_000
_SMALL = 200_000  # rows of query words that may be copied to every task, a few megabytes

# Letters and digits of ASCII, A-Z in lower case, and all other characters stay; the rest separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | bytes | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters; only A-Z change to lower case."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_WORD_BYTES).split()


class Shard:
    """Documents in the order they came, with all their words as numbers."""

    def __init__(self, number: int):
        self.number = number
        self.ids: list[int | None] = []
        self.sizes: list[int] = []
        self.length = 0
        self._found: list[np.ndarray] = []
        self._numbers: defaultdict[bytes, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        found = words(text)
        self.ids.append(doc_id)
        self.sizes.append(len(found))
        self.length += len(found)
        self._found.append(np.fromiter(map(self._numbers.__getitem__, found), np.int64, len(found)))

    def found(self) -> np.ndarray:
        """The number of each word of all documents, one after the other."""
        return np.concatenate([np.empty(0, np.int64), *self._found])

    def vocabulary(self) -> pa.Array:
        """The word of each number."""
        return pa.array(self._numbers, pa.binary())


def index_shards(
    docs: DataFrame, doc_id: str, text: str, rows: Callable[[Shard], pa.RecordBatch], schema: str, most: int = SHARD_WORDS
) -> DataFrame:
    """What ``rows`` makes of each shard of the documents, as a table with ``schema``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for key, body in zip(*batch.columns):
                shard.add(key.as_py(), body.as_py())
                if shard.length >= most:
                    yield rows(shard)
                    shard = Shard(shard.number + 1)
        if shard.ids:
            yield rows(shard)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(build, schema)


def copied_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, to be copied to every task if its ``rows`` are few enough; otherwise joins deal out both sides."""
    return F.broadcast(df) if rows <= _SMALL else df


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 in as few bytes as they need, seven bits in each, and where each number ends."""
    values = values.astype(np.uint64)
    size = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        longer = values >= 1 << bits
        if not longer.any():
            break
        size += longer
    ends = np.cumsum(size)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(size.max(initial=0)):
        at = np.flatnonzero(size > k)
        out[ends[at] - size[at] + k] = (values[at] >> np.uint64(7 * k)) & np.uint64(127) | ((size[at] > k + 1).astype(np.uint64) << np.uint64(7))
    return out, ends


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    raw = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(raw < 128) + 1
    if len(ends) == len(raw):
        return raw.astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    place = np.arange(len(raw)) - np.repeat(begins, ends - begins)
    return np.add.reduceat((raw & 127).astype(np.int64) << (7 * place), begins)


def slices(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow column of the stretches of ``data`` that stop at ``ends``."""
    bounds = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
