"""Pack tokenised documents into sequences of a fixed length, best fit first.

The plan is made on the histogram of piece lengths, never on documents: lengths go from
long to short, and each piece takes the sequence with the least room that still holds it.
Sequences of equal content are planned as one entry with a count.  Pieces then take the
planned slots of their length in the order of their rank within that length.
"""

from __future__ import annotations

import base64
import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import saved

END_OF_DOCUMENT = 2
LENGTH = 1024
_CACHED = 150_000
_ROWS = 1000  # pieces handed over at once
#: How the byte-level vocabulary's text is cut before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
_END_OF_TEXT_ID = 50256


class TextEncoder(dict):
    """Encodes texts word by word; holds the ids, as little-endian 32-bit numbers, of words that follow a blank.

    The vocabulary never joins a blank to what stands before it if a letter, digit or sign
    follows, so a text's ids are those of its words.  Texts with other blanks are encoded whole.
    """

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {_END_OF_TEXT: _END_OF_TEXT_ID}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def whole(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if _END_OF_TEXT in text else self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes | None:
        plain = word[:1].isalnum() or "!" <= word[:1] <= "~"
        if len(self) >= _CACHED:
            self.clear()
        self[word] = found = self.whole(f" {word}") if plain else None
        return found

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, words))
        except TypeError:  # a word that begins with another blank or a mark
            return self.whole(text)


@lru_cache(maxsize=1)
def _encoder(ranks_file: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(ranks_file)


def tokenised_pieces(
    docs: DataFrame, ranks_file: str, length: int = LENGTH, with_ids: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: its document, number, start, length and the CRC-32 of its ids; the ids on request.

    A document's ids end with the end-of-document id.  Only documents longer than ``length``
    are cut: into full pieces, of which the first takes the remainder.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    columns = [column.split()[0] for column in schema.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks_file)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            out = []
            for key, body in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(body or "") + end
                total = len(ids) // 4
                borders = [0, *range((total - 1) % length + 1, total + 1, length)]
                for piece, (begin, stop) in enumerate(zip(borders, borders[1:])):
                    part = ids[4 * begin : 4 * stop]
                    row = (key, piece, begin, stop - begin, zlib.crc32(part), np.frombuffer(part, "<i4"))
                    out.append(row[: len(columns)])
                    if len(out) == _ROWS:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
            yield pd.DataFrame(out, columns=columns)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(encode, schema)


def plan_slots(histogram: dict[int, int], length: int = LENGTH) -> pd.DataFrame:
    """Best fit over counts of lengths.

    Each row of the plan is a run of slots for pieces of one length: the piece of rank
    ``first_rank + k`` within the length goes to ``sequence_id + k`` at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> runs of sequences (first, how many)
    plan, opened = [], 0
    for size in sorted(histogram, reverse=True):
        rank, left = 0, histogram[size]

        def fill(first: int, count: int, free: int, size: int = size) -> None:
            """Put as many pieces of this size as fit into each of these sequences, or all that are left."""
            nonlocal rank, left
            fits = free // size
            full = min(count, left // fits)
            rest = left - full * fits if full < count else 0
            for number, each in ((full, fits), (int(rest > 0), rest)):
                if number:
                    for k in range(each):
                        plan.append((size, rank, number, first, length - free + k * size))
                        rank += number
                    room[free - each * size].append((first, number))
                    left, first, count = left - number * each, first + number, count - number
            if count:
                room[free].append((first, count))

        for free in sorted(f for f in room if f >= size):
            runs = room.pop(free)
            while runs and left:
                fill(*runs.pop(), free)
            room[free] += runs
            if not left:
                break
        if left:
            count = -(-left // (length // size))
            first, opened = opened, opened + count
            fill(first, count, length)
    return pd.DataFrame(plan, columns=["length", "first_rank", "slots", "sequence_id", "offset"], dtype="int64")


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece (columns ``doc_id``, ``piece``, ``length``).

    Sequences have no gaps and are at most ``length`` long.  ``pieces`` is read several times
    and must return the same rows each time, so pass a written table.
    """
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    dealt = pieces.withColumn("share", spread)
    counts = dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_slots(by_length, length)  # at most `length` lengths, whatever the number of documents
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    ranked = dealt.withColumn(
        "place", F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ).join(counts.select("length", "share", before.alias("before")), ["length", "share"])

    slots = {size: rows.to_numpy() for size, rows in plan.groupby("length")}

    def take(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(sizes), 2), np.int64)
        for size, at in sizes.groupby(sizes).indices.items():
            runs, rank = slots[size], ranks.to_numpy()[at]
            run = runs[np.searchsorted(runs[:, 1], rank, "right") - 1]
            out[at, 0], out[at, 1] = run[:, 3] + rank - run[:, 1], run[:, 4]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    slot = F.pandas_udf(take, "sequence_id long, offset long")
    return (
        ranked.withColumn("slot", slot("length", F.col("before") + F.col("place")))
        .select(*pieces.columns, "slot.sequence_id", "slot.offset")
    )


def pack_documents(docs: DataFrame, ranks_file: str | None = None, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenise all documents and pack them into as few sequences as best fit finds.

    A null or empty text is a piece of one id.  Repeated rows are packed each for itself.
    The file of token ranks defaults to the byte-level one in the folder of ``TOKENIZER_DIR``.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(saved(tokenised_pieces(docs, path, length, with_ids), "pieces"), length)
