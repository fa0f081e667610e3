"""Mix sources to target weights by weighted sampling without replacement.

Each source has a budget of words.  The whole source is taken as often as the budget holds
it.  What is left goes to documents in the order of exponential sampling keys: a random
exponential number divided by the document's quality weight, so better documents tend to
come first.  Running totals over that order tell which documents still fit; the one at the
border is taken in part, which makes every source meet its budget to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import saved

MOST_EPOCHS = 3
WEIGHTS = (1, 2, 3)
_BUCKET_ROWS = 1000


def word_count(text: str) -> Column:
    """Words between ASCII blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: its size, number of rows, and target.

    Sources in code-point order, null last, take the weights in turn and share the size of all
    documents.  A target stops at ``most_epochs`` times its source's size; the excess goes to the
    others by weight.  With the sources in order of limit by weight, that share by weight is
    the highest of those which each next source would get.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # these windows see one row per source
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    turn = F.row_number().over(by_name) - 1
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * most_epochs)
        .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
        .withColumn("share", F.max(F.col("left") / F.sum("weight").over(later)).over(every))
        .select("source", "source_size", "source_rows", F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target"))
    )


def quality_weights(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``weight`` of labelled documents: good ones tend to be taken first, bad ones last."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0).alias("weight"))


def plan_mix(docs: DataFrame, quality: DataFrame | None = None, seed: int = 7, row: str | None = None) -> DataFrame:
    """How many words of each document (``doc_id``, ``text``, ``source``) the mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, one row for each row of
    ``docs``, repeated rows included.  ``quality`` gives documents (``doc_id``) a positive ``weight``;
    others have 1.  The keys hang on ids and ``seed`` alone, so a rerun takes the same words.
    ``row`` names a column of whole numbers that tells rows with equal or null ids apart; the plan then has it, too.
    """
    own = [row] if row else []
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), *own)
    if quality is None:
        sized = sized.withColumn("quality", F.lit(1.0))
    else:
        best = quality.groupBy("doc_id").agg(F.max("weight").cast("double").alias("quality"))
        sized = sized.join(best, "doc_id", "left").fillna(1.0, ["quality"])
    sized = saved(sized, "sizes")
    targets = source_targets(sized)

    chance = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("doc_id", *own)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("key", -F.log(chance) / F.col("quality"))
        # Ranges of the key, in its order and about equally full, so that no source is summed in one task.
        .withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("source_rows") / _BUCKET_ROWS)))
    )
    sums = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    sums = sums.select(F.col("source").alias("of"), F.col("bucket").alias("no"), before.alias("bucket_before"))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size", *own).rowsBetween(Window.unboundedPreceding, 0)

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))
    part = F.least(F.col("size"), F.greatest(F.lit(0), budget - F.col("before")))
    return (
        keyed.withColumn("within", F.sum("size").over(in_bucket) - F.col("size"))
        .join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("no")))
        .withColumn("before", F.col("bucket_before") + F.col("within"))
        .withColumn("epochs", epochs)
        .select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"), *own)
    )


def mixed_documents(docs: DataFrame, plan: DataFrame, row: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as the plan takes them; a part of a document is its first words.

    ``row`` is the column that tells the rows apart.  Rows that share its value are repeated alike, and
    those without one are left out.
    """
    once = plan.groupBy(row).agg(F.max("size").alias("_size"), F.max("taken").alias("_taken"))
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each with the blanks before it
    cut = F.array_join(F.slice(words, 1, F.col("_words").cast("int")), "")
    part = F.col("_words") < F.col("_size")
    rounds = F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1)
    mixed = (
        docs.join(once.filter(F.col("_taken") > 0), row)
        .withColumn("_round", F.explode(rounds))
        .withColumn("_words", F.least(F.col("_size"), F.col("_taken") - F.col("_round") * F.col("_size")))
        .withColumn("text", F.when(part, cut).otherwise(F.col("text")))
    )
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        mixed = mixed.withColumn("n_chars", F.when(part, length).otherwise(F.col("n_chars")))
    return mixed.select(docs.columns)
