"""Customers entered more than once under names that differ by typing errors.

Two names at an edit distance of at most d have a text in common that each of
them becomes by losing at most d characters. So every name is filed under what is
left of it after each such loss, names of a country that share an entry are
compared exactly, and no pair is missed. Entries depend on whole names, so
names that merely share a common first or last name don't meet. Of long names only the first WINDOW
characters are varied and filed, which bounds the entries of a name.

Equal names are compared once, whatever the number of their customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 40


def shortened(names: Column) -> Column:
    """An array of names and what each becomes without one of its first WINDOW characters."""

    def without_each(name: Column) -> Column:
        places = F.sequence(F.lit(1), F.least(F.greatest(F.length(name), F.lit(1)), F.lit(WINDOW)))
        return F.transform(places, lambda at: F.concat(name.substr(F.lit(1), at - 1), name.substr(at + 1, F.length(name))))

    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, without_each))))


def similar_customers(customers: DataFrame, most: int = 2) -> DataFrame:
    """Pairs (customer_a, customer_b, distance) of one country whose full names are at most `most` edits apart.

    A name is first_name, a space and last_name in lower case; an edit inserts,
    deletes or replaces a character. Customers without a country or one of the
    names are in no pair. customer_a is the smaller id.
    """
    name = F.lower(F.concat("first_name", F.lit(" "), "last_name"))
    people = customers.select("customer_id", "country", name.alias("name")).where("country IS NOT NULL AND name IS NOT NULL")
    names = people.groupBy("country", "name").agg(F.min("customer_id").alias("name_id"), F.count("*").alias("holders"))
    left = F.array(F.substring("name", 1, WINDOW + most))
    for _ in range(most):
        left = shortened(left)
    entries = F.array_distinct(F.transform(left, lambda rest: F.xxhash64("country", F.substring(rest, 1, WINDOW - most))))
    filed = names.select("name_id", F.explode(entries).alias("entry"))
    other = filed.withColumnRenamed("name_id", "other_id")
    # A name has hundreds of entries, which Spark's estimate of their size leaves out: it would broadcast them all.
    met = filed.hint("merge").join(other.hint("merge"), "entry").where("name_id < other_id").select("name_id", "other_id").distinct()
    for end in ("name", "other"):
        met = met.join(names.select(F.col("name_id").alias(f"{end}_id"), F.col("name").alias(f"{end}_text")), f"{end}_id")
    close = met.withColumn("distance", F.levenshtein("name_text", "other_text")).where(F.col("distance") <= most)
    close = close.select("name_id", "other_id", "distance")
    same = names.where("holders > 1").select("name_id", F.col("name_id").alias("other_id"), F.lit(0).alias("distance"))
    holders = people.join(names, ["country", "name"]).select("name_id", "customer_id")
    pairs = close.unionByName(same).join(holders, "name_id").join(holders.toDF("other_id", "other_customer"), "other_id")
    pairs = pairs.where("name_id != other_id OR customer_id < other_customer")
    return pairs.select(
        F.least("customer_id", "other_customer").alias("customer_a"), F.greatest("customer_id", "other_customer").alias("customer_b"), "distance"
    )
