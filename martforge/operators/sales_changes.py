"""Unusual sales days and lasting changes of the sales level, per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import sum_exact, utc_date


def category_sales_changes(sales: DataFrame, span: int = 91, weeks: int = 6, threshold: float = 5.0) -> DataFrame:
    """(category, day, kind, sales, expected, score), where kind is 'unusual day' or 'new level'.

    An unusual day lies far from the median of the same weekday both in the ``weeks`` before and in those after it.
    A new level begins where a line through the ``span`` days before a day and one through the ``span`` days from it on
    don't meet: lines follow trend and season, so that neither counts as a change. ``sales`` and ``expected`` are
    then the levels after and before. A level needs sales on most days of either side, or a few purchases would decide. ``score`` counts standard errors; only those above ``threshold`` are returned.

    Days without sales count as zero. Values are compared as square roots, whose spread doesn't
    grow with the level. A category's series has one row per calendar day, whatever the number of sales.
    """
    daily = sales.groupBy("category", utc_date("order_date").alias("day")).agg(sum_exact("total_amount").cast("double").alias("sales"))
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = daily.select("category").distinct().crossJoin(calendar).select("category", "first", F.explode(F.sequence("first", "last")).alias("day"))
    series = days.join(daily, ["category", "day"], "left").select(
        "category", "day", F.datediff("day", "first").alias("t"), F.dayofweek("day").alias("weekday"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"), F.sqrt(F.coalesce("sales", F.lit(0.0))).alias("root"),
    )

    category = Window.partitionBy("category")
    weekday = Window.partitionBy("category", "weekday")
    around = weekday.orderBy("day")
    before, after = _median("root").over(around.rowsBetween(-weeks, -1)), _median("root").over(around.rowsBetween(1, weeks))
    series = series.withColumns({"before": F.coalesce(before, after), "after": F.coalesce(after, before)})
    nearer = F.when(F.abs(F.col("root") - F.col("before")) <= F.abs(F.col("root") - F.col("after")), F.col("before")).otherwise(F.col("after"))
    series = series.withColumn("usual", nearer).withColumn("off", F.col("root") - (F.col("before") + F.col("after")) / 2)
    # 1.4826 times the median deviation is the standard deviation of normal values; where most days are alike, the plain one is taken.
    spread = F.greatest(1.4826 * _median(F.abs("off")).over(category), F.when(_median(F.abs("off")).over(category) == 0, F.stddev("off").over(category)))
    series = series.withColumn("spread", spread).withColumn("day_score", (F.col("root") - F.col("usual")) / F.col("spread"))
    unusual = F.abs("day_score") > threshold
    season = _median("root").over(weekday) - _median("root").over(category)
    series = series.withColumn("level", F.when(~F.coalesce(unusual, F.lit(False)), F.col("root") - season))

    order = category.orderBy("day")
    past, coming = order.rowsBetween(-span, -1), order.rowsBetween(0, span - 1)
    selling = (F.col("sales") > 0).cast("int")
    lines = series.withColumns({
        "old": _line_at_day(past), "new": _line_at_day(coming),
        "days_before": F.count("level").over(past), "days_after": F.count("level").over(coming),
        "selling_before": F.avg(selling).over(past), "selling_after": F.avg(selling).over(coming),
    })
    # The end of a line through n points has a variance of 4 / n.
    error = F.col("spread") * F.sqrt(4 / F.col("days_before") + 4 / F.col("days_after"))
    enough = (F.least("days_before", "days_after") >= span // 2) & (F.greatest("selling_before", "selling_after") > 0.5)
    lines = lines.withColumn("jump", F.when(enough, (F.col("new") - F.col("old")) / error))
    strongest = F.max(F.struct(F.abs("jump"), -F.col("t"))).over(order.rowsBetween(-(span // 2), span // 2))
    lines = lines.withColumn("peak", strongest == F.struct(F.abs("jump"), -F.col("t")))

    found = F.array(
        F.when(unusual, _change("unusual day", F.col("sales"), F.col("usual"), "day_score")),
        F.when(F.col("peak") & (F.abs("jump") > threshold), _change("new level", F.greatest("new", F.lit(0.0)) ** 2, F.greatest("old", F.lit(0.0)), "jump")),
    )
    return lines.select("category", "day", F.inline(F.filter(found, lambda c: c.isNotNull()))).orderBy("category", "day", "kind")


def _median(col):
    return F.percentile(col, F.lit(0.5))


def _line_at_day(window):
    """The value at the current day of a line through the levels of the window's days."""
    t = F.col("t").cast("double")
    return F.regr_intercept("level", t).over(window) + F.regr_slope("level", t).over(window) * t


def _change(kind, sales, expected_root, score):
    return F.struct(F.lit(kind).alias("kind"), sales.alias("sales"), (expected_root ** 2).alias("expected"), F.col(score).alias("score"))
