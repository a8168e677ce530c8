"""Mixing the sources of a corpus to target weights by weighted fair queueing.

The documents of each source are shuffled by a hash of their ids and served in
that order, over again if the source is to be repeated. A copy of a document is
finished at the virtual time at which its source's words so far, divided by the
source's target, are served. Sorted by that time, the copies of all sources are
interleaved in proportion to their targets, and at time 1 every source has
reached its target and the mix its total budget: cutting the order there needs
no pass over the whole of it. Running sums are taken within blocks of a source
and over the blocks' totals, so a large source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.documents import document_id, free_name, one_row_per_value
from martforge.session import checkpoint_root

BLOCK_ROWS = 50_000
BROADCAST_SOURCES = 100_000


def word_count(text_col: str = "text"):
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds `target` to (source, source_size): the words the mix is to take from the source.

    Sources in order of their names, null last, get the weights in turn, over
    and over. Together they take `share` times all words. None takes more than
    `most` times its own; what it leaves is shared among the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)))
    weighted = weighted.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limits in this order while the words for each unit of weight rise.
    order = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = weighted.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    )
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per row of `docs`: (id_col, source, size, source_size, target, copies, taken, finish).

    `copies` says how often the mix holds the document, 0 to `most` times, and
    `taken` how many words these are. `finish` lists the virtual times of the
    copies. A source's last copy is taken if that brings the source closer to
    its target. Documents without words have size 0 and take no share.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(document_id(id_col, text_col)).alias("shuffled"),
        F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"),
    ).checkpoint()
    blocks = max(1, rows.count() // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod("shuffled", F.lit(blocks)))
    totals = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sizes = totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).checkpoint()
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("block_start"))

    def look_up(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
        """Join on columns that may be null; a small right side goes to every task."""
        right = right.withColumnsRenamed({c: f"_{c}" for c in columns})
        right = F.broadcast(right) if right.count() <= BROADCAST_SOURCES else right
        return left.join(right, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]).drop(*[f"_{c}" for c in columns])

    inside = Window.partitionBy("source", "block").orderBy("shuffled", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    served = rows.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    served = look_up(look_up(served, starts.checkpoint(), "source", "block"), targets, "source")
    begins = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda turn: turn * F.col("source_size") + F.col("block_start") + F.col("start"))
    served = served.withColumn("begins", F.filter(begins, lambda at: at + F.col("size") / 2 <= F.col("target")))
    return served.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", F.size("begins").alias("copies"),
        (F.size("begins") * F.col("size")).cast("long").alias("taken"),
        F.transform("begins", lambda at: (at + F.col("size")) / F.greatest("target", F.lit(1.0))).alias("finish"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The rows of the mix in their global order, with the columns of `docs`; a document taken twice is there twice.

    Rows that share an id are one document here, and one of them stands for all.
    """
    key = document_id(id_col, text_col)
    mixed = mix_sources(docs.withColumn(id_col, key), id_col=id_col, text_col=text_col, source_col=source_col, **settings)
    own, finish = free_name(docs, "_id"), free_name(docs, "_finish")
    times = mixed.groupBy(F.col(id_col).alias(own)).agg(F.min("finish").alias(finish))
    out = one_row_per_value(docs.withColumn(own, key).join(times, own), own).withColumn(finish, F.explode(finish))
    return out.orderBy(finish, own).select(*[F.col(f"`{c}`") for c in docs.columns])
