"""martforge: a Spark-native retail sales warehouse.

The library cleans five raw shop tables (customers, products, orders, order
lines and payments), joins them into one sales row per order line, publishes a
country-partitioned sales fact with daily, monthly, yearly, customer, product,
country and category marts as Parquet-backed catalog tables, and checks the
result with data-quality and reconciliation queries.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst plans it and the same code runs on a laptop or a large
cluster.
"""

__version__ = "0.1.0"
