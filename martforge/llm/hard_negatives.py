"""Hard negatives for contrastive training: rows of another label that score a
little below an anchor's positives.

Vectors are packed into an R-tree by sort-tile-recursive loading: Spark cuts all
rows into slabs by their first coordinate, and every batch of a slab is tiled on
its widest coordinates into leaves of LEAF rows with a bounding box each. The
sign of an anchor's components decides which corner of a box gives the greatest
inner product and which the least, so a box has an interval of scores. An anchor
opens its boxes from the greatest upper end down. It skips those whose interval
lies outside its score window, and those strictly below its k-th best row so far.

Anchors are searched in blocks, broadcast one at a time. Each task keeps its best
rows of every anchor. So that few of them travel, a part of the tree is searched
first, and its k-th best scores are where the search of the whole tree begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import checkpoint_root

LEAF = 64  # rows in a box
SLAB = (1 << 12, 1 << 19)  # rows in a slab: fewer aren't worth a task, more don't go in one
TILED = 3  # coordinates that a batch is tiled on
ANCHORS = 1 << 14  # broadcast at once
TOGETHER = 1 << 11  # queries that are held against a batch's boxes at once
SCOUTED = 32  # one page in so many is searched first
LOWEST, HIGHEST = -(1 << 62), 1 << 62
NODE = "ids binary, labels binary, vectors binary, low binary, high binary, sizes binary"
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


@dataclass(frozen=True)
class Queries:
    """What to look for: a row of each array for each query."""

    anchor: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    positive: np.ndarray  # 0 while positives are looked for
    positive_score: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    wanted: int

    def __getitem__(self, rows) -> Queries:
        return replace(self, **{k: v[rows] for k, v in vars(self).items() if isinstance(v, np.ndarray)})


def usable_rows(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Rows (id, label, vector, anchor) with whole numbers for components; of rows that share an id, one."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite)
    row = F.struct(F.xxhash64(label_col).alias("label"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def matrix(vectors: pa.Array) -> np.ndarray:
    """A row for each vector; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def tiles(rows: np.ndarray, vectors: np.ndarray, coordinates: np.ndarray) -> Iterator[np.ndarray]:
    """The rows dealt into leaves: cut into slabs by the first coordinate, and each slab likewise by the others."""
    if len(rows) <= LEAF or not len(coordinates):
        yield from (rows[k : k + LEAF] for k in range(0, len(rows), LEAF))
        return
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    slabs = ceil((len(rows) / LEAF) ** (1 / len(coordinates)))
    size = ceil(len(rows) / slabs / LEAF) * LEAF
    for k in range(0, len(rows), size):
        yield from tiles(rows[k : k + size], vectors, coordinates[1:])


def slab_count(rows: int, cores: int) -> int:
    """Enough slabs to keep all cores busy, unless they became small, and none too large for a task."""
    return max(1, min(ceil(rows / SLAB[0]), 3 * cores), ceil(rows / SLAB[1]))


def packed(rows: DataFrame) -> DataFrame:
    """The lower levels of the tree, a node for each batch of a slab: its rows leaf by leaf, and their boxes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"))
            widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:TILED]
            leaves = list(tiles(np.arange(len(vectors)), vectors, widest))
            order, sizes = np.concatenate(leaves), np.array([len(leaf) for leaf in leaves])
            vectors, starts = vectors[order], np.cumsum(sizes) - sizes
            ids, labels = (batch.column(name).to_numpy()[order] for name in ("id", "label"))
            node = [ids, labels, vectors, np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts), sizes]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in node], ["ids", "labels", "vectors", "low", "high", "sizes"])

    first = F.coalesce(F.get("vector", F.lit(0)), F.lit(0))
    slabs = slab_count(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.withColumn("first", first).repartitionByRange(slabs, "first", "id").sortWithinPartitions("first", "id").select("id", "label", "vector").mapInArrow(pack, NODE)


def best_rows(query: np.ndarray, score: np.ndarray, row: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `wanted` highest scores of each query, equal ones by row id."""
    order = np.lexsort((row, -score, query))
    query, score, row = query[order], score[order], row[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < wanted], score[place < wanted], row[place < wanted]


def search_node(node: dict[str, np.ndarray], queries: Queries, floor: np.ndarray, best: tuple) -> tuple:
    """The best rows of each query after a node of the tree; raises `floor` to each query's k-th best score.

    Boxes are opened from the greatest upper end down, 1, 2, 4, ... at a time.
    """
    width = min(queries.vector.shape[1], node["vectors"].shape[1])  # what one side lacks is zero
    vectors, asked = node["vectors"][:, :width], queries.vector[:, :width]
    peak = int(np.abs(vectors).max(initial=0)) * int(np.abs(asked).max(initial=0)) * width
    kind = np.float64 if peak < 1 << 53 else np.int64  # floats multiply faster, and whole numbers of that size are exact
    vectors, asked, low, high = (x.astype(kind) for x in (vectors, asked, node["low"][:, :width], node["high"][:, :width]))
    up, down = np.maximum(asked, 0), np.minimum(asked, 0)
    upper, lower = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    closed = (upper < queries.least[:, None]) | (lower > queries.most[:, None])
    place = np.argsort(np.argsort(-upper, axis=1, kind="stable"), axis=1)
    ends = np.cumsum(node["sizes"])
    opened, step = 0, 1
    while opened < len(ends):
        turn = (place >= opened) & (place < opened + step) & ~closed & (upper >= floor[:, None])
        found = [best]
        for leaf in np.flatnonzero(turn.any(axis=0)):
            own, who = slice(ends[leaf] - node["sizes"][leaf], ends[leaf]), np.flatnonzero(turn[:, leaf])
            score = asked[who] @ vectors[own].T
            fits = (score >= np.maximum(floor, queries.least)[who, None]) & (score <= queries.most[who, None])
            fits &= (node["labels"][own] == queries.label[who, None]) == queries.same_label
            fits &= node["ids"][own] != queries.anchor[who, None]
            at, row = np.nonzero(fits)
            found.append((who[at], score[at, row].astype(np.int64), node["ids"][own][row]))
        if len(found) > 1:
            best = best_rows(*(np.concatenate(part) for part in zip(*found)), queries.wanted)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(floor)) == queries.wanted)
            floor[full] = np.maximum(floor[full], best[1][np.searchsorted(best[0], full, "right") - 1])
        opened, step = opened + step, step * 2
    return best


def search(tree: DataFrame, queries: Queries, floor: np.ndarray | None = None) -> DataFrame:
    """The best rows of each query (FOUND), among all nodes."""
    shared = tree.sparkSession.sparkContext.broadcast((queries, np.full(len(queries.anchor), LOWEST) if floor is None else floor))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, floors = shared.value
        blocks = [slice(k, k + TOGETHER) for k in range(0, len(every.anchor), TOGETHER)]
        state = [(every[own], floors[own].copy(), (np.empty(0, np.int64),) * 3) for own in blocks]
        for batch in batches:
            for values in batch.to_pylist():
                node = {name: np.frombuffer(value, np.int64) for name, value in values.items()}
                for name, rows in (("vectors", len(node["ids"])), ("low", len(node["sizes"])), ("high", len(node["sizes"]))):
                    node[name] = node[name].reshape(rows, -1)
                state = [(queries, floor, search_node(node, queries, floor, best)) for queries, floor, best in state]
        for queries, _, (query, score, row) in state:
            columns = [queries.anchor[query], queries.positive[query], queries.positive_score[query], row, score]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return tree.mapInArrow(look, FOUND).withColumn("rank", rank).where(F.col("rank") <= queries.wanted)


def search_in_two_steps(tree: DataFrame, queries: Queries) -> DataFrame:
    """As search, but first some nodes give each query a score that its k-th best row reaches."""
    scouted = search(tree.where(F.pmod(F.xxhash64("ids"), F.lit(SCOUTED)) == 0), queries).where(F.col("rank") == queries.wanted)
    reached = {(r.anchor_id, r.positive_id): r.score for r in scouted.collect()}
    return search(tree, queries, np.array([reached.get(q, LOWEST) for q in zip(queries.anchor.tolist(), queries.positive.tolist())], np.int64))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component x counts as floor(scale * x), and a score is the inner product of
    whole numbers, which must fit in 64 bits. An anchor's positives are its
    `positives` best other rows of the same label; the negatives of a positive are the
    `negatives` best rows of other labels that score between window[0] and
    window[1] percent of it. Equal scores go by id. Where there are fewer rows,
    all are returned. Rows without an id, a label or a vector, or with a null or
    infinite component, take no part. Of rows that share an id one counts. A
    shorter vector counts as ending in zeros.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = usable_rows(vectors, is_anchor, id_col, vector_col, label_col, scale).checkpoint()
    tree = packed(rows).checkpoint()
    anchors = rows.where("anchor").select("id", "label", "vector")
    blocks = max(1, ceil(anchors.count() / ANCHORS))
    found = []
    for block in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not asked.num_rows:
            continue
        n, vector = asked.num_rows, matrix(pa.concat_arrays(asked.column("vector").chunks))
        ids, labels = asked.column("id").to_numpy(), asked.column("label").to_numpy()
        zero = np.zeros(n, np.int64)
        near = search_in_two_steps(tree, Queries(ids, labels, vector, zero, zero, zero + LOWEST, zero + HIGHEST, True, positives)).toArrow()
        anchor, positive, score = (near.column(name).to_numpy() for name in ("anchor_id", "id", "score"))
        order = np.argsort(ids)
        of = order[np.searchsorted(ids, anchor, sorter=order)]
        least, most = -(-window[0] * score // 100), window[1] * score // 100
        pairs = Queries(anchor, labels[of], vector[of], positive, score, least, most, False, negatives)
        found.append(search_in_two_steps(tree, pairs[least <= most]).checkpoint())
    if not found:
        found = [spark.createDataFrame([], FOUND + ", rank int")]
    return reduce(DataFrame.union, found).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
