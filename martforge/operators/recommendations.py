"""Products that a customer hasn't bought yet and is likely to.

What customers buy is a table of customers by products, 1 where a customer has
bought a product. Its strongest patterns, the leading singular vectors, are
found by repeated passes over the customers. A customer's purchases are then
expressed in these patterns, which gives every product a score, and the best
products not bought yet are recommended.

* A pass keeps a vector per product in every task and sends back only their
  sums, so its cost follows the number of purchases, whoever made them. The
  catalogue bounds these vectors and the longest list of purchases; MOST_PRODUCTS guards that bound.
* A customer weighs the same whatever the number of purchases, so resellers don't set
  the patterns.
* Scores are computed for a block of customers at a time and only the best kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint_root

MOST_PRODUCTS = 1_000_000
ENTRIES = 1 << 17  # purchases whose vectors are held at once
SCORES = 1 << 22  # held at once
JUDGES = 20_000  # customers, about, whose kept purchases decide on the number of patterns


def customer_blocks(batch: pa.RecordBatch, products: np.ndarray, most: int, least: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Customers, where the purchases of each begin, and the places of all products bought, some customers at a time.

    A block has up to `most` purchases, each customer counting as `least` at least; a customer is never split.
    """
    customers, bought = batch.column("customer_id").to_numpy(), batch.column("products")
    places = np.searchsorted(products, bought.flatten().to_numpy())
    starts = bought.offsets.to_numpy() - bought.offsets[0].as_py()
    load = np.cumsum(np.maximum(np.diff(starts), least))
    first = 0
    while first < len(customers):
        last = max(first + 1, int(np.searchsorted(load, (load[first - 1] if first else 0) + most, "right")))
        yield customers[first:last], starts[first:last] - starts[first], places[starts[first] : starts[last]]
        first = last


def tastes(patterns: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each customer's purchases expressed in the patterns, and the weight of each purchase of a customer."""
    weight = 1 / np.sqrt(np.diff(np.append(starts, len(places))))
    return np.add.reduceat(patterns[places], starts) * weight[:, None], weight


def purchase_patterns(baskets: DataFrame, products: np.ndarray, patterns: int, passes: int) -> np.ndarray:
    """Orthonormal columns that span the strongest patterns of purchases, a row for each product."""
    columns = [f"v{k}" for k in range(patterns)]
    found = np.linalg.qr(np.random.default_rng(7).standard_normal((len(products), patterns)))[0]

    def one_pass(current: np.ndarray) -> Callable:
        shared = baskets.sparkSession.sparkContext.broadcast(current)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(shared.value)
            for batch in batches:
                for _, starts, places in customer_blocks(batch, products, ENTRIES):
                    taste, weight = tastes(shared.value, starts, places)
                    each = np.repeat(taste * weight[:, None], np.diff(np.append(starts, len(places))), axis=0)
                    for k in range(sums.shape[1]):
                        sums[:, k] += np.bincount(places, each[:, k], len(sums))
            rows = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, sums[rows].T)], ["place", *columns])

        return add

    for _ in range(passes):
        sums = baskets.mapInArrow(one_pass(found), "place long, " + ", ".join(f"{c} double" for c in columns))
        table = sums.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        image = np.zeros_like(found)
        image[table.column("place").to_numpy()] = np.stack([table.column(c).to_numpy() for c in columns], axis=1)
        found = np.linalg.qr(image)[0]
    return found


def scores_by_popularity(popular: np.ndarray, customers: int) -> np.ndarray:
    return np.broadcast_to(popular, (customers, len(popular)))


def best_number_of_patterns(baskets: DataFrame, products: np.ndarray, popular: np.ndarray, found: np.ndarray, most: int) -> int:
    """How many patterns put most kept purchases among the `most` best products not bought; 0 stands for popularity."""
    numbers = [0] + [1 << k for k in range(found.shape[1].bit_length()) if 1 << k <= found.shape[1]]
    shared = baskets.sparkSession.sparkContext.broadcast((products, popular, found))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, popular, found = shared.value
        hits = np.zeros(len(numbers), np.int64)
        for batch in batches:
            kept = dict(zip(batch.column("customer_id").to_pylist(), np.searchsorted(products, batch.column("kept").to_numpy())))
            for customers, starts, places in customer_blocks(batch, products, SCORES, len(products)):
                taste, rows = tastes(found, starts, places)[0], np.arange(len(customers))
                wanted = np.array([kept[c] for c in customers.tolist()])
                for k, number in enumerate(numbers):
                    scores = taste[:, :number] @ found[:, :number].T if number else scores_by_popularity(popular, len(customers)).copy()
                    scores[np.repeat(rows, np.diff(np.append(starts, len(places)))), places] = -np.inf
                    hits[k] += ((scores > scores[rows, wanted][:, None]).sum(axis=1) < most).sum()
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(hits)], ["number", "hits"])

    share = F.lit(JUDGES / max(1, baskets.count()))
    judges = baskets.where(F.col("kept").isNotNull() & (F.pmod(F.xxhash64("customer_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)))
    hits = {r.number: r.hits for r in judges.mapInArrow(judge, "number long, hits long").groupBy("number").agg(F.sum("hits").alias("hits")).collect()}
    best = max(hits, key=lambda number: (hits[number], -number), default=0)
    return best if best and hits[best] > hits[0] + 2 * hits[0] ** 0.5 else 0  # less may be chance


def recommend_products(sales: DataFrame, most: int = 10, patterns: int = 32, passes: int = 5) -> DataFrame:
    """Up to `most` products for each buying customer: (customer_id, rank, product_id, score), best first.

    A customer who has bought nearly all products gets fewer. Equal scores go by product id.
    """
    checkpoint_root(sales.sparkSession)
    bought = sales.select("customer_id", "product_id").where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    schema = "customer_id long, rank int, product_id long, score double"
    baskets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("bought"))
    size = F.size("bought")
    kept = F.when(size > 1, F.get("bought", F.pmod(F.xxhash64("customer_id"), size).cast("int")))
    baskets = baskets.withColumn("kept", kept).checkpoint()
    buyers = baskets.select(F.explode("bought").alias("product_id")).groupBy("product_id").count()
    if buyers.count() > MOST_PRODUCTS:
        raise ValueError(f"recommendations hold a vector per product and take up to {MOST_PRODUCTS} products")
    if baskets.isEmpty():
        return sales.sparkSession.createDataFrame([], schema)
    products, popular = (column.to_numpy() for column in buyers.orderBy("product_id").toArrow().columns)
    popular = popular / baskets.count()
    learned = baskets.select("customer_id", F.when(F.col("kept").isNull(), F.col("bought")).otherwise(F.array_remove("bought", F.col("kept"))).alias("products"), "kept")
    found = purchase_patterns(learned, products, min(patterns, len(products)), passes)
    number = best_number_of_patterns(learned, products, popular, found, most)
    shared = sales.sparkSession.sparkContext.broadcast((products, popular, found[:, :number]))

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, popular, found = shared.value
        wanted = min(most, len(products))
        for batch in batches:
            for customers, starts, places in customer_blocks(batch, products, SCORES, len(products)):
                scores = tastes(found, starts, places)[0] @ found.T if found.size else scores_by_popularity(popular, len(customers))
                scores = scores.round(9)
                scores[np.repeat(np.arange(len(customers)), np.diff(np.append(starts, len(places)))), places] = -np.inf
                least = -np.partition(-scores, wanted - 1, axis=1)[:, wanted - 1]
                row, place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                order = np.lexsort((place, -scores[row, place], row))
                row, place = row[order], place[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
                row, place, rank = row[rank <= wanted], place[rank <= wanted], rank[rank <= wanted]
                columns = [customers[row], rank.astype(np.int32), products[place], scores[row, place]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["customer_id", "rank", "product_id", "score"])

    return baskets.select("customer_id", F.col("bought").alias("products")).mapInArrow(recommend, schema)
