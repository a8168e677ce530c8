"""Near-duplicate documents by weighted min-hashing of word shingles.

Each document is the weighted set of its five-word shingles. A shingle weighs
its number of occurrences times its inverse document frequency, measured over
all documents. Improved consistent weighted sampling draws 24 samples per
document, such that two documents agree in a sample with a probability equal to
their weighted Jaccard similarity. Documents that agree in all samples of a
band are compared exactly, and those of similarity 0.8 or more are linked.
Linked documents form classes.

* Document frequencies are held in a table of fixed size whose error is a fixed
  share of the number of documents, so weights behave alike at every size.
* The members of a group of copies share shingles that are frequent because of
  the group itself. The inverse document frequency therefore varies by a
  quarter only; a steeper one would push real copies below the threshold.
* Documents with the same shingles are one vertex. In each band's bucket all
  are compared with a few leaders, first by their samples, then by their texts.
  Those lead that share most buckets with others, as the text does that others
  were made from. That joins most copies at little cost. Where a bucket still
  holds several classes, its members outside the largest class are compared with
  all others: two copies of one text may resemble only that text, which need
  not be a leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.documents import id_and_text
from martforge.llm.windows import mix, text_blocks, word_windows
from martforge.operators.graph import connected_components
from martforge.session import checkpoint_root

CELL_BITS = 20  # of the table of document frequencies
SLICE = 1 << 15  # its cells are summed in slices of this many
RARE = 1e-3  # share of documents up to which a shingle counts as rare
IDF_RANGE = 0.25  # a shingle that no other document has weighs 1 + this, one that all have 1
LEADERS = 8  # members of a bucket that all others are compared with first
LED = 1024  # members of a bucket that meet its leaders in one task
BLOCK = 512  # members of a crowded bucket that are compared at once with as many others
COLUMNS = 4096  # shingles held at once as a table of texts by shingles
SLACK = 0.3  # pairs whose share of equal samples is this far below the threshold aren't compared by text
ID_BITS = 44  # of a shingle's hash; the rest of a word holds the document's number in its batch


def shingle_counts(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each occurs in it, and the first of each text."""
    hashes, starts = word_windows(texts, size)
    number = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    keys = np.sort((number << np.uint64(ID_BITS)) | (hashes >> np.uint64(64 - ID_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(ID_BITS))
    return keys & np.uint64((1 << ID_BITS) - 1), counts, bounds


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(ID_BITS - CELL_BITS)).astype(np.int64)


def shingle_weights(docs: DataFrame, size: int) -> np.ndarray:
    """Inverse document frequency of the shingles of each cell, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(1 << CELL_BITS, np.int64), 0
        for batch in batches:
            for block in text_blocks(batch):
                total += np.bincount(_cells(shingle_counts(block.column("text"), size)[0]), minlength=1 << CELL_BITS)
            documents += batch.num_rows
        yield from rows({i: total[i * SLICE : (i + 1) * SLICE] for i in range((1 << CELL_BITS) // SLICE)} | {-1: np.array([documents])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                more = np.frombuffer(counts, np.int64)
                sums[part] = sums[part] + more if part in sums else more
        yield from rows(sums)

    def rows(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        full = {k: v for k, v in sums.items() if v.any()}
        yield pa.RecordBatch.from_pydict({"part": pa.array(full, pa.int32()), "counts": pa.array([v.tobytes() for v in full.values()], pa.binary())})

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition(16, "part").mapInArrow(add, schema).collect()
    sums = {r.part: np.frombuffer(r.counts, np.int64) for r in parts}
    documents = max(1, int(sums.pop(-1, [0])[0]))
    seen = np.zeros(1 << CELL_BITS)
    for part, counts in sums.items():
        seen[part * SLICE : (part + 1) * SLICE] = counts
    share = np.maximum(seen - np.median(seen), 0) / documents  # the median is what rare shingles add to every cell
    return (1 + IDF_RANGE * np.clip(np.log(share + RARE) / np.log(RARE), 0, 1)).astype(np.float32)


def _gamma_tables() -> tuple[np.ndarray, np.ndarray]:
    """4096 evenly spread quantiles of the gamma distribution of shape 2, and their logarithms."""
    x = np.linspace(0, 30, 300_001)
    at = np.interp((np.arange(4096) + 0.5) / 4096, 1 - np.exp(-x) * (1 + x), x)
    return at.astype(np.float32), np.log(at).astype(np.float32)


def weighted_samples(shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray, samples: int) -> np.ndarray:
    """Consistent weighted samples, a row for each text that has shingles."""
    gamma, log_gamma = _gamma_tables()
    own = bounds[:-1][np.diff(bounds) > 0]
    log_weight = np.log(weights).astype(np.float32)
    out = np.empty((len(own), samples), np.uint64)
    if not len(own):
        return out
    base = mix(shingles + np.uint64(1))
    for k in range(samples):
        u = (base ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
        u = (u ^ (u >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        r = gamma[(u >> np.uint64(52)).astype(np.intp)]
        beta = ((u >> np.uint64(28)) & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
        step = np.floor(log_weight / r + beta)
        value = log_gamma[((u >> np.uint64(16)) & np.uint64(0xFFF)).astype(np.intp)] - r * (step - beta + 1)
        # Order floats by their bits, and carry the shingle and its step along in the lower half.
        bits = value.view(np.uint32)
        ordered = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        identity = (u ^ (step.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1))) & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat((ordered << np.uint64(32)) | identity, own) & np.uint64(0xFFFFFFFF)
    return out


def signatures(docs: DataFrame, weights, size: int, bands: int, rows: int) -> DataFrame:
    """For each document two hashes of its weighted shingles, a bucket key for each band and a byte of each sample."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = weights.value
        for batch in batches:
            for block in text_blocks(batch):
                shingles, counts, bounds = shingle_counts(block.column("text"), size)
                full = np.diff(bounds) > 0
                digests = np.zeros((2, len(full)), np.uint64)
                keys = np.zeros((len(full), bands), np.uint64)
                samples = np.zeros((len(full), bands * rows), np.uint8)
                if full.any():
                    for j in (0, 1):
                        part = mix((shingles + np.uint64(j * 7 + 1)) * np.uint64(0x9E3779B97F4A7C15)) * counts.astype(np.uint64)
                        digests[j, full] = np.add.reduceat(part, bounds[:-1][full])
                    drawn = weighted_samples(shingles, counts * idf[_cells(shingles)], bounds, bands * rows)
                    samples[full] = drawn & np.uint64(0xFF)
                    for b in range(bands):
                        key = np.full(len(drawn), b + 1, np.uint64)
                        for j in range(rows):
                            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + drawn[:, b * rows + j])
                        keys[full, b] = key
                lists = [
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(full * values.shape[1])]).astype(np.int32), values[full].ravel().view(kind))
                    for values, kind in ((keys, np.int64), (samples, np.int8))
                ]
                yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, digests.view(np.int64)), *lists], ["id", "d1", "d2", "keys", "samples"])

    return docs.mapInArrow(sign, "id long, d1 long, d2 long, keys array<long>, samples array<tinyint>")


def similar_pairs(pairs: DataFrame, weights, size: int, threshold: float) -> DataFrame:
    """Those of the pairs (a, b, text_a, text_b) whose weighted Jaccard similarity reaches the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = weights.value
        for batch in batches:
            for block in text_blocks(batch, "text_a"):
                n, sides = block.num_rows, []
                for text in ("text_a", "text_b"):
                    shingles, counts, bounds = shingle_counts(block.column(text), size)
                    sides.append((shingles, np.repeat(np.arange(n, dtype=np.uint64), np.diff(bounds)), counts * idf[_cells(shingles)]))
                (_, pair, weight), (_, other_pair, other_weight) = sides
                _, at, to = np.intersect1d(*((of << np.uint64(ID_BITS)) | shingles for shingles, of, _ in sides), assume_unique=True, return_indices=True)
                shared = np.bincount(pair[at].astype(np.int64), np.minimum(weight[at], other_weight[to]), n)
                total = np.bincount(pair.astype(np.int64), weight, n) + np.bincount(other_pair.astype(np.int64), other_weight, n)
                yield block.select(["a", "b"]).filter(pa.array(shared >= threshold * (total - shared)))

    return pairs.mapInArrow(compare, "a long, b long")


def unfinished(buckets: DataFrame, classes: DataFrame, compared: int) -> DataFrame:
    """Members, with their classes, of the buckets of more than `compared` members that hold several classes.

    Of buckets with the same members one is enough.
    """
    placed = buckets.join(classes, "rep")
    several = placed.groupBy("key").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("rep")).alias("members")
    )
    several = several.where((F.col("low") != F.col("high")) & (F.col("n") > compared)).groupBy("members", "n").agg(F.min("key").alias("key"))
    return placed.join(several.select("key", "n"), "key").checkpoint()


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (rep, class) after joining those whose members a and b are linked."""
    links = links.checkpoint()
    if links.isEmpty():
        return classes
    for end in ("a", "b"):
        links = links.join(classes.select(F.col("rep").alias(end), F.col("class").alias(f"class_{end}")), end)
    merged = connected_components(links, "class_a", "class_b").withColumnRenamed("vertex", "class")
    return classes.join(merged, "class", "left").select("rep", F.coalesce("component", "class").alias("class")).checkpoint()


def similarities(texts: pa.Array, idf: np.ndarray, size: int) -> np.ndarray:
    """Weighted Jaccard similarity of every two of the texts."""
    shingles, counts, bounds = shingle_counts(texts, size)
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), counts)
    # The n-th occurrence of a shingle is an element of its own, so that the lesser of two counts is what both texts have.
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    weight = np.repeat(idf[_cells(shingles)], counts).astype(np.float64)
    total = np.bincount(text, weight, len(texts))
    _, first, column, holders = np.unique(
        np.repeat(shingles, counts) | (turn.astype(np.uint64) << np.uint64(ID_BITS)), return_index=True, return_inverse=True, return_counts=True
    )
    common = holders > 1
    place = np.cumsum(common) - 1
    kept = common[column]
    text, column, weight = text[kept], place[column[kept]], weight[first[common]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((len(texts), len(texts)))
    for low in range(0, len(weight), COLUMNS):
        own = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(texts), min(COLUMNS, len(weight) - low)))
        held[text[own], column[own] - low] = 1
        shared += (held * weight[low : low + COLUMNS]) @ held.T
    np.fill_diagonal(shared, total)
    return shared / np.maximum(total[:, None] + total - shared, 1e-9)


def links_in_crowds(placed: DataFrame, texts: DataFrame, weights, size: int, threshold: float) -> DataFrame:
    """Links (a, b) that join all members of a bucket which a chain of similar pairs connects.

    Large buckets are dealt into blocks, each of the largest class or of the
    others. A block of others is compared with every other block in a task of its
    own; what is in the largest class is linked already.
    """

    def link(group: pa.Table) -> pa.Table:
        reps, classes = group.column("rep").to_numpy(), group.column("class").to_numpy()
        if (classes == classes[0]).all():
            return pa.table({"a": reps[:0], "b": reps[:0]})
        near = similarities(group.column("text").combine_chunks(), weights.value, size) >= threshold
        near |= np.eye(len(reps), dtype=bool)
        least, before = np.arange(len(reps)), None
        while before is None or (least != before).any():
            before, least = least, np.where(near, least, len(reps)).min(axis=1)
        linked = classes != classes[least]
        return pa.table({"a": reps[linked], "b": reps[least[linked]]})

    sizes = placed.groupBy("key", "class").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "class")).alias("most"), F.sum("count").alias("n"))
    others, blocks = F.ceil((F.col("n") - F.col("most.count")) / BLOCK), F.ceil(F.col("most.count") / BLOCK)
    largest = largest.select("key", F.col("most.class").alias("largest"), others.cast("int").alias("others"), (others + blocks).cast("int").alias("blocks"))
    settled = F.col("class") == F.col("largest")
    within = F.pmod(F.xxhash64("rep"), F.when(settled, F.col("blocks") - F.col("others")).otherwise(F.col("others"))).cast("int")
    own = within + F.when(settled, F.col("others")).otherwise(0)
    met = F.filter(F.sequence(F.lit(0), F.when(settled, F.col("others")).otherwise(F.col("blocks")) - 1), lambda other: other != F.col("own"))
    meetings = F.transform(met, lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other))
    dealt = placed.drop("n").join(largest, "key").withColumn("own", own).select("key", "rep", "class", F.explode(meetings).alias("meeting"))
    dealt = dealt.join(texts.withColumnRenamed("id", "rep"), "rep").select("key", "meeting", "rep", "class", "text")
    return dealt.groupBy("key", "meeting").applyInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.8, bands: int = 8, rows: int = 3
) -> DataFrame:
    """One row per document: (id_col, class_id, class_size, kept).

    class_id is the smallest id of the class, and that document is kept. Rows
    that share an id are one document. Texts shorter than `size` words have one
    shingle, all their words. Texts without words, null ones included, are one
    class. A row without an id gets a negative one made from its text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = id_and_text(docs, id_col, text_col)
    weights = spark.sparkContext.broadcast(shingle_weights(source, size))
    signed = signatures(source, weights, size, bands, rows).checkpoint()
    same = signed.groupBy("d1", "d2").agg(F.min(F.struct("id", "keys", "samples")).alias("one")).select("d1", "d2", F.col("one.id").alias("rep"), "one.keys", "one.samples")
    buckets = same.select("rep", "samples", F.explode("keys").alias("key"))
    crowded = buckets.groupBy("key").agg(F.count("*").alias("held")).where("held > 1")
    buckets = buckets.join(crowded, "key").dropDuplicates(["key", "rep"]).checkpoint()
    members = buckets.select("rep").distinct()
    texts = source.join(members.withColumnRenamed("rep", "id"), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")).checkpoint()

    classes = members.withColumn("class", F.col("rep"))
    equal_samples = F.size(F.filter(F.zip_with("samples", "leader.samples", lambda x, y: x == y), lambda same: same))
    placed = unfinished(buckets, classes, 1)
    shared = buckets.groupBy("rep").agg(F.sum("held").alias("shared"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("shared"), F.xxhash64("rep"), "rep"))
    leading = placed.join(shared, "rep").withColumn("rank", rank).where(F.col("rank") <= LEADERS)
    # A crowded bucket's members are spread over several tasks, and its leaders go to each.
    tasks = F.ceil(F.col("n") / LED).cast("int")
    leading = leading.select("key", F.struct("rep", "class", "samples").alias("leader"), F.explode(F.sequence(F.lit(0), tasks - 1)).alias("task"))
    pairs = placed.withColumn("task", F.pmod(F.xxhash64("rep"), tasks).cast("int")).join(leading, ["key", "task"])
    pairs = pairs.where("class != leader.class").where(equal_samples >= (threshold - SLACK) * bands * rows)
    pairs = pairs.select(F.least("rep", "leader.rep").alias("a"), F.greatest("rep", "leader.rep").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
    classes = merge_classes(classes, similar_pairs(pairs.select("a", "b", "text_a", "text_b"), weights, size, threshold))
    classes = merge_classes(classes, links_in_crowds(unfinished(buckets, classes, LEADERS + 1), texts, weights, size, threshold))

    # Every document joins its class through its shingles; heavy groups of copies are few and split by Spark's skew handling.
    merged = same.select("d1", "d2", "rep").join(classes, "rep", "left").select("d1", "d2", F.coalesce("class", "rep").alias("class_id"))
    placed = signed.select("id", "d1", "d2").join(merged, ["d1", "d2"]).groupBy("id").agg(F.min("class_id").alias("class_id")).checkpoint()
    sizes = placed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return placed.join(sizes, "class_id").select(F.col("id").alias(id_col), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept"))
