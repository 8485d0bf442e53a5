"""Mix the sources of a corpus to target weights by repeating documents.

The words of every source are added up and compared with its target, which gives
the source's repetition rate. A document then comes floor(rate) times, plus once
more with a probability equal to the rate's fraction. The number drawn for that
last copy depends only on a seed and the documents themselves, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

#: Documents of a source that are drawn together, about.
GROUP_SIZE = 10_000


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """(source, source_size, n_docs, target) for every source of (source, size) rows.

    The sources, by code point with null last, weigh what `weights` says, over and
    over. They share the size of all by weight, but none gets more than `most` times
    its own; what is cut off goes to the others by weight, until none is above.

    The totals are handled as one row for each source, in a single task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.lit(float(most)) * F.col("source_size")
    # Sources reach their limit in the order of limit / weight. Those before a source in this order are at their
    # limits when it is judged; it stays below its own if what they leave, shared by weight, gives it less.
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    judged = totals.withColumn("weight", weight).withColumn("level", level) \
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything))
    return judged.select("source", "source_size", "n_docs",
                         F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target"))


def draw_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 42) -> DataFrame:
    """(doc_id, size, source_size, target, copies): how often the mix takes each document.

    Size is the number of words, 0 for null and empty texts. Draws are shared out
    within groups of about GROUP_SIZE documents of a source: the documents of a group
    stand by size, and their numbers are evenly spaced from a start that the seed
    gives. So each document still has the same chance, and as many long documents as
    short ones get the copy, which keeps a source near its target. Groups follow from
    the ids, so no source is too large for a task. Repeated rows are drawn one by one;
    an empty table gives no rows.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = cut_lineage(source_targets(sizes, weights, most), "source-targets")
    both = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "d.source", "size", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.expr(f"n_docs div {GROUP_SIZE} + 1")).alias("group"))
    fraction = F.col("rate") - F.floor("rate")
    start = F.pmod(F.xxhash64("source", "group", F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    place = F.row_number().over(Window.partitionBy("source", "group").orderBy(
        F.desc("size"), F.xxhash64("doc_id", F.lit(seed)), "doc_id"))
    drawn = F.floor(start + place * fraction) > F.floor(start + (place - 1) * fraction)
    return both.select("doc_id", "size", "source_size", "target",
                       (F.floor("rate") + drawn.cast("long")).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 42) -> DataFrame:
    """All columns of docs, each document as often as the mix takes it.

    doc_id must be unique; null, empty and repeated texts are documents like others.
    """
    copies = draw_copies(docs, weights, most, seed).where("copies > 0").select(
        "doc_id", F.explode(F.expr("sequence(1, copies)")))
    return docs.join(copies.select("doc_id"), "doc_id").select(docs.columns)
