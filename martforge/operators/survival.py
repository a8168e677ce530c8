"""How long customers wait until they buy again, counting those who haven't yet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import utc_date
from martforge.operators.sales import SALES_CTES


def repurchase_curve(sales: DataFrame, as_of: str | datetime) -> DataFrame:
    """Share of waits that last longer than each number of days: (days, at_risk, returned, share_waiting).

    Each day on which a customer buys starts a wait, which ends on the customer's
    next such day or is still open at the date of ``as_of``. Open waits count as at risk
    up to their length, so customers who bought lately don't look lost. A
    customer has at most one row per day and the curve one per length, which the calendar bounds.
    """
    days = sales.select("customer_id", utc_date("order_date").alias("day")).distinct()
    later = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = days.withColumn("next", later).select(
        F.datediff(F.coalesce("next", F.to_date(F.lit(as_of))), "day").alias("days"), F.col("next").isNotNull().cast("long").alias("ended")
    )
    lengths = waits.groupBy("days").agg(F.count("*").alias("waits"), F.sum("ended").alias("returned"))
    at_least, up_to = Window.orderBy(F.desc("days")), Window.orderBy("days")
    curve = lengths.withColumn("at_risk", F.sum("waits").over(at_least)).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(up_to)
    return curve.select("days", "at_risk", "returned", share.alias("share_waiting")).orderBy("days")


REPURCHASE_CURVE_SQL = SALES_CTES + """,
days AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM sales),
waits AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM days),
lengths AS (SELECT coalesce(next, DATE '2026-01-01') - day AS days, count(*) AS waits, count(next) AS returned FROM waits GROUP BY 1),
curve AS (SELECT *, sum(waits) OVER (ORDER BY days DESC) AS at_risk FROM lengths)
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS share_waiting
FROM curve WHERE returned > 0 ORDER BY days
""".removeprefix("\n")
