"""How document filters overlap: what each removes at each place of each order, and what it costs in good documents.

Five filters judge every document once.  A document's failures make a mask of five bits, and how many documents have each
mask answers for all 120 orders.  Four filters look at the text alone.  The fifth looks for earlier copies: a sketch counts
texts in cells, several for each text, and a text with a cell of its own cannot have a copy.  Only the others are compared
in full.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import saved

FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than four fifths of the words are distinct",
    "C": "more than a tenth of the characters are A-Z",
    "D": "any of # $ % & * |",
    "E": "the same text as a document with a smaller id",
}
COPY = 1 << list(FILTERS).index("E")

# The sketch: pages of cells, each as a bitmap of 4 KB.  All of a text's cells are in one page.  Beyond about a hundred
# million documents the largest sketch fills up; it then clears fewer texts, and more are compared in full.
PAGE_CELLS = 32768
MOST_PAGES = 16384  # 64 MB
_TEXTS = 2000  # for each page, as long as there may be more pages
_CELLS = 3  # for each text

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> Column:
    """The mask of the filters A to D; a text without a word fails A only."""
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    size = F.size(words)
    upper = F.length(text) - F.length(F.translate(text, _UPPER, ""))
    failed = [size < 100, 100 * F.size(F.array_distinct(words)) < 80 * size, 100 * upper > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(x, 1 << k).otherwise(0) for k, x in enumerate(failed)), F.lit(0))


def _cells(digest: Column, pages: int) -> tuple[Column, Column]:
    """A text's page and its cells there, from the bits of its digest."""
    bits = [F.shiftrightunsigned(digest, 15 * k).bitwiseAND(F.lit(PAGE_CELLS - 1)).cast("int") for k in range(_CELLS)]
    return F.pmod(F.shiftrightunsigned(digest, 45), F.lit(pages)).cast("int"), F.array_distinct(F.array(*bits))


def shared_cells(digests: DataFrame, pages: int) -> DataFrame:
    """The merged sketch: for each ``page`` a bitmap ``shared`` of the cells that more than one text fell into."""
    page, cells = _cells(F.col("digest"), pages)
    counted = digests.select(page.alias("page"), F.explode(cells).alias("cell")).groupBy("page", "cell").count()
    return counted.filter("count > 1").groupBy("page").agg(F.expr("bitmap_construct_agg(cell)").alias("shared"))


def _possible_repeats(rows: DataFrame, sketch: DataFrame, pages: int) -> DataFrame:
    """The rows all of whose cells are shared."""
    page, cells = _cells(F.col("digest"), pages)

    def is_shared(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring("shared", F.floor(cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.pmod(F.floor(byte / F.pow(F.lit(2), cell % 8)), F.lit(2)) == 1

    found = rows.withColumn("page", page).join(F.broadcast(sketch), "page")
    return found.filter(F.forall(cells, is_shared)).drop("page", "shared")


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the mask of the filters that each document fails.

    A null text counts as empty and a null part as the empty string.  A document without an id has no place in the order
    of ids: it neither is a copy nor makes others copies.  Rows with one id and one text are no copies of each other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    named = named.withColumn("digest", F.xxhash64("text"))
    judged = saved(named.select("doc_id", "part", "digest", text_failures(F.col("text")).alias("failed")), "text-filters")
    with_id = judged.filter("doc_id IS NOT NULL")

    pages = min(MOST_PAGES, with_id.count() // _TEXTS + 1)
    sketch = saved(shared_cells(with_id, pages), "shared-cells")
    repeats = _possible_repeats(named.filter("doc_id IS NOT NULL").select("doc_id", "digest", "text"), sketch, pages)
    first = repeats.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("digest"), F.lit(True).alias("first"))
    copies = _possible_repeats(with_id, sketch, pages).join(first, ["doc_id", "digest"], "left_anti")
    copies = copies.select("doc_id", "digest").distinct().withColumn("copy", F.lit(COPY))
    flagged = with_id.join(copies, ["doc_id", "digest"], "left").withColumn("failed", F.col("failed") + F.coalesce("copy", F.lit(0)))
    return flagged.select("doc_id", "part", "failed").unionByName(judged.filter("doc_id IS NULL").select("doc_id", "part", "failed"))


def mask_counts(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part and mask, how many documents have it, and how many of them are labelled good and toxic.

    Where labels of one document differ, it counts as both.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    with_id = judged.filter("doc_id IS NOT NULL").join(known, "doc_id", "left")
    rows = with_id.unionByName(judged.filter("doc_id IS NULL"), allowMissingColumns=True)
    n = [F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic"))]
    return rows.groupBy("part", "failed").agg(*n)


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from ``mask_counts``.

    ``kept`` and ``removed`` are the documents after and by the step.  ``redundant`` ones fail its filter but went earlier,
    ``unique_fails`` fail no other.  ``good_lost`` and ``toxic_lost`` are labelled ones among the removed.  ``shapley`` adds
    up what the filter removes over all orders.
    """
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for k, name in enumerate(order):
            own = 1 << list(FILTERS).index(name)
            steps.append(f"struct('{''.join(order)}' AS filter_order, {k + 1} AS step, {own} AS own, {before} AS before)")
            before |= own
    every = counts.select("*", F.expr(f"inline(array({', '.join(steps)}))"))
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, what: str | Column = "n") -> Column:
        return F.sum(F.when(condition, F.col(what) if isinstance(what, str) else what).otherwise(0)).cast("long")

    # Each of the filters that a document fails removes it in equally many orders.
    first_in = F.expr(f"{factorial(len(FILTERS))} * n div greatest(bit_count(failed), 1)")
    return every.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        total(fails, first_in).alias("shapley"),
    )
