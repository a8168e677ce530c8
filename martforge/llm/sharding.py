"""Assigning documents to shards through a lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the first slot of its order that is
still free, until the table is full. All shards thus hold almost equally many
slots, and when one is added or removed most slots keep their shard. A document's
key is hashed to a slot; the table is broadcast, so placing a document is one
lookup, whatever the number of documents or shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.documents import document_id, free_name

SLOTS = 65537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number of each slot. `slots` is prime and larger than the number of shards."""
    if not 0 < len(shards) < slots or len(set(shards)) != len(shards):
        raise ValueError("shards must be different names, fewer than the slots")
    hashes = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in shards]
    at = [h % slots for h in hashes]
    step = [(h >> 64) % (slots - 1) + 1 for h in hashes]
    table = [-1] * slots
    left = slots
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            left -= 1
            if not left:
                return table


def assign_shards(docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """`docs` with two more columns, `slot` and `shard` (a name of `shards`), which replace columns of these names.

    Rows with the same id share a shard. A row without an id is placed by its text.
    """
    spark = docs.sparkSession
    numbers = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",").cast("array<int>")
    at, name = free_name(docs, "_slot"), free_name(docs, "_shard")
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(numbers).alias(at, "number")).select(at, F.get(names, F.col("number")).alias(name))
    slot = F.pmod(F.xxhash64(document_id(id_col, text_col)), F.lit(slots)).cast("int")
    placed = docs.withColumn(at, slot).join(F.broadcast(table), at)
    return placed.withColumns({"slot": F.col(at), "shard": F.col(name)}).drop(at, name)
