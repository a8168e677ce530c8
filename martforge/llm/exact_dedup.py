"""Exact duplicates: rows whose texts are equal but for white space.

Texts are grouped by digest and by their whole content, so no two different
texts are ever merged. Each map task first combines the copies it holds; the
copies of one text then meet in several salted groups, and the winners of these
are combined once more. A text with very many copies therefore reaches any task
as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 8
HEAVY_SHARE = 10_000  # at most so many texts are heavy, each with over one in so many rows


def without_white_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per row of `docs`: (id_col, keep_id, group_size, kept, text_sha256).

    A null text is empty. Of equal texts the one with the most characters
    stays, then the smallest id, a null id coming last. Rows that repeat with
    the same id count in group_size and are kept or dropped alike.
    """
    checkpoint_root(docs.sparkSession)
    plain = without_white_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), plain.alias("plain"), digest(plain).alias("digest"),
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("chars"),
    )
    # The greatest of these is the longest original with the smallest id.
    best = F.struct("chars", F.col("id").isNotNull().alias("has_id"), (-F.col("id")).alias("minus_id"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))).groupBy("digest", "salt", "plain").agg(
        F.max(best).alias("best"), F.count("*").alias("n")
    )
    groups = salted.repartition("digest").groupBy("digest", "plain").agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    contents = F.count("*").over(Window.partitionBy("digest"))
    # Only where different texts share a digest is the text needed from here on.
    groups = groups.withColumn("contents", contents).where("n > 1 OR contents > 1").select(
        "digest", F.when(F.col("contents") > 1, F.col("plain")).alias("plain"), (-F.col("best.minus_id")).alias("keep_id"), "n"
    ).checkpoint()
    light = rows.select("id", "digest").checkpoint()
    if groups.where("plain IS NOT NULL").isEmpty():
        placed = _members(light, groups.drop("plain"))
    else:
        shared = groups.where("plain IS NOT NULL")
        clashing = F.broadcast(shared.select("digest").distinct()) if shared.count() <= HEAVY_SHARE else shared.select("digest").distinct()
        placed = _members(light.join(clashing, "digest", "left_anti"), groups.where("plain IS NULL").drop("plain")).unionByName(
            rows.join(clashing, "digest", "left_semi").join(shared, ["digest", "plain"]).select("id", "digest", "keep_id", "n")
        )
    size = F.coalesce("n", F.lit(1)).cast("long")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return placed.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), size.alias("group_size"), F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _members(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with its group, or nulls. Heavy groups are few by their definition and looked up in every task; the others are joined."""
    heavy_rows = max(1000, rows.count() // HEAVY_SHARE)
    heavy = F.broadcast(groups.where(F.col("n") > heavy_rows).select("digest", F.struct("keep_id", "n").alias("heavy")))
    light = groups.where(F.col("n") <= heavy_rows).select(F.col("digest").alias("key"), F.struct("keep_id", "n").alias("light"))
    # Rows placed already get a key of their own, which spreads them over all tasks.
    key = F.when(F.col("heavy").isNull(), F.col("digest")).otherwise(F.concat(F.lit("placed "), F.col("id").cast("string")))
    found = rows.join(heavy, "digest", "left").withColumn("key", key).join(light, "key", "left")
    group = F.coalesce("heavy", "light")
    return found.select("id", "digest", group["keep_id"].alias("keep_id"), group["n"].alias("n"))
