"""Daily KPI cells that add up to any range of days and any filter.

Sums add up, distinct customers do not: a cell keeps two sketches of its customers
(all, and repeat customers) that merge without counting anybody twice. A sketch
takes 32 KB at most, however many customers it holds, and its count is off by
about 0.6% (one standard deviation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Binary logarithm of the registers of a sketch.
SKETCH_SIZE = 15
SUMS = ("gmv", "orders", "delayed", "outcomes")
SKETCHES = ("customers", "repeaters")


def daily_kpi_cells(facts: DataFrame) -> DataFrame:
    """One cell for each day, city, category and carrier with orders."""
    repeater = F.when(F.col("is_repeat_customer") == 1, F.col("customer_id"))
    return facts.groupBy(F.to_date("created_at").alias("day"), "city", "category", "carrier").agg(
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_delayed").alias("delayed"),
        F.sum("has_outcome").alias("outcomes"),
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"),
        F.hll_sketch_agg(repeater, SKETCH_SIZE).alias("repeaters"),
    )


def trailing_kpis(cells: DataFrame, window_days: int = 90) -> DataFrame:
    """The four KPIs of each city over the last ``window_days`` days, for every day from the first cell to the last.

    GMV, orders and the late rate are exact; the repeat rate comes from merged
    sketches. Filter the cells first for a category or carrier.

    Days are cut into blocks as long as the window, so a window is the end of one
    block and the start of the next. Sketches merged from each block's start and
    towards its end answer every window with one more merge, where merging its
    days one by one would take ``window_days``.
    """
    merged = cells.groupBy("city", "day").agg(*[F.sum(name).alias(name) for name in SUMS], *[F.hll_union_agg(name).alias(name) for name in SKETCHES])
    days = cells.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.sequence("first", "last").alias("days"))
    number = F.posexplode("_days").alias("number", "day")
    every_day = cells.select("city").distinct().withColumn("_days", days.scalar()).select("city", number)
    daily = every_day.join(merged, ["city", "day"], "left").withColumn("block", F.floor(F.col("number") / window_days))
    in_block = Window.partitionBy("city", "block")
    from_start = in_block.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_end = in_block.orderBy(F.desc("number")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    city = Window.partitionBy("city").orderBy("number")
    # Days without orders have no sketch; merging none at all would give an empty one of another size.
    ends, starts = (
        {f"_{name}_{side}": F.when(F.count(name).over(frame) > 0, F.hll_union_agg(name).over(frame)) for name in SKETCHES}
        for side, frame in (("end", to_end), ("start", from_start))
    )
    whole = {name: F.sum(name).over(city.rowsBetween(1 - window_days, Window.currentRow)) for name in SUMS}
    daily = daily.withColumns(ends).withColumns(starts)
    # The window's first day lies in the block before, unless the window is a whole block.
    before = {f"_{name}_before": F.when(F.pmod(F.col("number") + 1, F.lit(window_days)) != 0, F.lag(f"_{name}_end", window_days - 1).over(city)) for name in SKETCHES}
    windows = daily.withColumns(whole | before).where("orders > 0")

    def distinct(name: str) -> F.Column:
        start, earlier = F.col(f"_{name}_start"), F.col(f"_{name}_before")
        return F.hll_sketch_estimate(F.coalesce(F.hll_union(start, earlier), start, earlier)).cast("double")

    customers, outcomes = distinct("customers"), F.col("outcomes")
    return windows.select(
        "day",
        "city",
        F.col("gmv").cast("decimal(38,2)").alias("gmv"),
        F.col("orders").cast("long").alias("orders"),
        F.when(outcomes > 0, F.col("delayed") / outcomes).otherwise(0.0).alias("delayed_order_rate"),
        F.when(customers > 0, F.least(distinct("repeaters") / customers, F.lit(1.0))).otherwise(0.0).alias("repeat_rate"),
    )
