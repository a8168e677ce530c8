"""Which categories customers buy one after the other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint_root

#: Customers times sequences that a task looks at together.
CELLS = 2_000_000


def purchase_sequences(sales: DataFrame, min_customers: int = 10, min_share: float = 0.1) -> DataFrame:
    """Sequences of two or more categories that many customers follow: (categories, customers, next_share).

    A customer follows a sequence by buying its categories at strictly rising
    times, whatever lies between. Sequences followed by at least
    ``min_customers`` and by ``min_share`` of all buying customers are returned, of any length.
    ``next_share`` is the share of those who follow all but the last category that buy it too.

    Sequences grow by one category a round. The purchases are stored once, sorted by customer and time. Each round
    reads them again and follows every candidate from its first category on, so that tasks return
    only a count for each candidate, and nothing is stored for each customer and sequence. The sequences
    found, but no purchases, pass through Spark's driver.
    """
    spark = sales.sparkSession
    checkpoint_root(spark)
    bought = sales.select("customer_id", "order_date", "category").distinct().checkpoint()
    least = max(min_customers, min_share * bought.select("customer_id").distinct().count())
    buyers = bought.where("category IS NOT NULL").groupBy("category").agg(F.count_distinct("customer_id").alias("customers"))
    # At most 1 / min_share times as many as the categories an average customer buys.
    frequent = buyers.where(F.col("customers") >= least).orderBy("category").collect()
    names = [r.category for r in frequent]
    found = {(i,): r.customers for i, r in enumerate(frequent)}
    rows = []
    if names:
        number = F.array_position(F.array(*map(F.lit, names)), F.col("category")).cast("int") - 1
        purchases = (
            bought.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
            .select("customer_id", F.unix_micros(F.col("order_date").cast("timestamp")).alias("at"), number.alias("category"))
            .where("category >= 0")
            .repartition("customer_id").sortWithinPartitions("customer_id", "at").checkpoint()
        )
    steps = []
    while found:
        places = {s: i for i, s in enumerate(found)}
        # Without its first or its last category, a frequent sequence is frequent too.
        longer = [(*s, c) for s in found for c in range(len(names)) if (*s[1:], c) in found]
        if not longer:
            break
        steps.append(_step(longer, places))
        counts = _followers(purchases, steps, len(names))
        shorter, found = found, {s: counts[i] for i, s in enumerate(longer) if counts.get(i, 0) >= least}
        steps[-1] = _step(found, places)
        rows += [([names[c] for c in s], n, n / shorter[s[:-1]]) for s, n in found.items()]
    categories = sales.schema["category"].dataType.simpleString()
    return spark.createDataFrame(rows, f"categories array<{categories}>, customers long, next_share double")


def _step(sequences, places: dict[tuple, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each sequence, the place of all but its last category among the shorter ones, and that category."""
    return np.array([places[s[:-1]] for s in sequences], int), np.array([s[-1] for s in sequences], int)


def _followers(purchases: DataFrame, steps: list, categories: int) -> dict[int, int]:
    """How many customers follow each sequence of the last step."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(steps[-1][0]), np.int64)
        together = max(1, CELLS // max(len(last) for _, last in steps))
        for customer, at, category in _whole_customers(batches):
            first, following = _next_purchases(customer, at, category, categories)
            for i in range(0, len(first), together):
                reached = first[i : i + together]
                for shorter, last in steps:
                    reached = following[reached[:, shorter], last]
                total += (reached < len(customer)).sum(axis=0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], ["sequence", "customers"])

    counted = purchases.mapInArrow(count, "sequence long, customers long").groupBy("sequence").agg(F.sum("customers").alias("n"))
    return {r.sequence: r.n for r in counted.collect()}


def _whole_customers(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches, cut between customers."""
    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        customer = columns[0]
        cut = int(np.argmax(customer == customer[-1]))
        if cut:
            waiting.append([c[:cut] for c in columns])
        if waiting and (cut or waiting[-1][0][-1] != customer[-1]):
            yield [np.concatenate(parts) for parts in zip(*waiting)]
            waiting = []
        waiting.append([c[cut:] for c in columns])
    if waiting:
        yield [np.concatenate(parts) for parts in zip(*waiting)]


def _next_purchases(customer: np.ndarray, at: np.ndarray, category: np.ndarray, categories: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the first purchase of each category by each customer, and for each
    row those of the next ones at a later time. The number of rows stands for
    none, and nothing follows it."""
    n = len(customer)
    begins = np.append(True, customer[1:] != customer[:-1])
    moves = begins | np.append(True, at[1:] != at[:-1])
    person = np.cumsum(begins) - 1
    later = np.append(np.flatnonzero(moves), n)[np.cumsum(moves)]
    start, whose = np.append(np.flatnonzero(begins), later), np.append(np.arange(person[-1] + 1), person)
    found = np.full((len(start) + 1, categories), n, np.int64)
    for c in range(categories):
        rows = np.append(np.flatnonzero(category == c), n)
        row = rows[np.searchsorted(rows, start)]
        found[:-1, c] = np.where(np.append(person, -1)[row] == whose, row, n)
    return found[: len(found) - n - 1], found[len(found) - n - 1 :]
