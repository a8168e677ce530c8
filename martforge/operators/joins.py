"""Joins of a large table to a dimension, safe for skewed keys.

A dimension is broadcast only after an aggregate over it has shown that its row
count and byte size are within the limits. Otherwise the join shuffles, and
keys that carry a large share of the big side's rows (one customer may place a
third of all orders) are salted: their big-side rows are spread over several
salt values and the matching dimension rows are copied to each salt, so no task
receives a whole hot key. Results are exact either way; sampling only decides
the layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class JoinLimits:
    """When a dimension may be broadcast, and how hot keys are split."""

    max_broadcast_rows: int = 2_000_000
    max_broadcast_bytes: int = 256 * 1024 * 1024
    sample_fraction: float = 0.01
    hot_share: float = 0.01
    salts: int = 32


DEFAULT_LIMITS = JoinLimits()


def _row_width(df: DataFrame):
    """Upper estimate of a row's bytes: string lengths plus a fixed width for
    the other types."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(16))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def fits_broadcast(df: DataFrame, limits: JoinLimits = DEFAULT_LIMITS, byte_slack: float = 1.0) -> bool:
    """Measure a dimension: True when its rows and ``byte_slack`` times its
    bytes are under the limits.

    One distributed aggregate (partial counts and sums in every task), so no
    rows move to a single task however large the table is.
    """
    if limits.max_broadcast_rows <= 0:
        return False
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_width(df)).alias("bytes")).first()
    n, size = probe["n"], probe["bytes"] or 0
    return n <= limits.max_broadcast_rows and size * byte_slack <= limits.max_broadcast_bytes


def fits_broadcast_all(tables: list[tuple[DataFrame, float]], limits: JoinLimits = DEFAULT_LIMITS) -> list[bool]:
    """:func:`fits_broadcast` for several (table, byte slack) pairs in one job."""
    if limits.max_broadcast_rows <= 0:
        return [False] * len(tables)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_width(df)).alias("bytes")).select(F.lit(i).alias("i"), "n", "bytes")
        for i, (df, _) in enumerate(tables)
    ]
    probe = parts[0]
    for p in parts[1:]:
        probe = probe.unionByName(p)
    measured = {r["i"]: (r["n"], r["bytes"] or 0) for r in probe.collect()}
    return [
        measured[i][0] <= limits.max_broadcast_rows and measured[i][1] * slack <= limits.max_broadcast_bytes
        for i, (_, slack) in enumerate(tables)
    ]


def hot_keys(big: DataFrame, key: str, limits: JoinLimits = DEFAULT_LIMITS) -> list:
    """Keys holding at least ``hot_share`` of a sample of the big side.

    At most ``1 / hot_share`` keys can qualify, so the list is bounded whatever
    the data size.
    """
    sample = big.select(key).where(F.col(key).isNotNull()).sample(fraction=limits.sample_fraction, seed=17)
    cap = max(1, int(1 / limits.hot_share))
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    # The top keys and the sample's size come back in one job.
    top = counts.orderBy(F.desc("n")).limit(cap).select(key, "n", F.lit(False).alias("is_total"))
    total = counts.agg(F.sum("n").alias("n")).select(F.lit(None).cast(counts.schema[key].dataType).alias(key), "n",
                                                      F.lit(True).alias("is_total"))
    rows = top.unionByName(total).collect()
    size = next((r["n"] for r in rows if r["is_total"]), None) or 0
    if size == 0:
        return []
    return [r[key] for r in rows if not r["is_total"] and r["n"] >= limits.hot_share * size]


def salted_join(big: DataFrame, dim: DataFrame, key: str, how: str, keys_hot: list, salts: int) -> DataFrame:
    """Shuffle join in which each hot key is split over ``salts`` tasks."""
    if not keys_hot:
        return big.join(dim, key, how)
    is_hot = F.col(key).isin(keys_hot)
    big_s = big.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
    )
    dim_s = dim.withColumn(
        "_salt",
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    return big_s.join(dim_s, [key, "_salt"], how).drop("_salt")


def lookup_join(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    limits: JoinLimits = DEFAULT_LIMITS,
    bound: DataFrame | None = None,
    sample_from: DataFrame | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Join a large table to a dimension on ``key``: broadcast when measured
    small, otherwise a shuffle join with hot keys salted.

    ``bound`` may name a cheaper table known to be at least as large as
    ``dim`` (such as the raw table a cleaned dimension was derived from: cleaning
    never adds rows); it is measured instead, with its bytes doubled for slack.
    ``sample_from`` may name a cheaper table with the big side's key
    distribution (its raw source) in which to look for hot keys. ``fits``
    passes a size check already made (see :func:`fits_broadcast_all`).
    """
    if fits is None:
        fits = fits_broadcast(bound, limits, byte_slack=2.0) if bound is not None else fits_broadcast(dim, limits)
    if fits:
        return big.join(F.broadcast(dim), key, how)
    hot = hot_keys(sample_from if sample_from is not None else big, key, limits)
    return salted_join(big, dim, key, how, hot, limits.salts)
