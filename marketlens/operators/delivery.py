"""Delivery reports: late rates by carrier, city and lane, seller lanes and delay distributions.

"Late" here is the status bucket: a completed shipment whose delivery_status
starts with 'Late' (case-sensitive). A shipment is completed when it has a
delivery time. Repeated and fan-out shipment rows each count, as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import (
    CANONICAL_CARRIERS,
    LATE_BUCKETS,
    count_where,
    is_bucket_late,
    is_completed,
    line_fee,
    line_gmv,
    month_label,
    month_start,
    rounded_ratio,
    rounded_signed_ratio,
)


def _completed_late_counts(shipments: DataFrame, *keys: str) -> DataFrame:
    return (
        shipments.where(is_completed())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("delivered_orders"), count_where(is_bucket_late()).alias("delayed_orders"))
    )


def delay_by_carrier(shipments: DataFrame) -> DataFrame:
    """Completed shipments, late count and late percent per carrier, worst first."""
    counts = _completed_late_counts(shipments, "carrier")
    return counts.select(
        "carrier",
        "delivered_orders",
        "delayed_orders",
        rounded_ratio(F.col("delayed_orders"), F.col("delivered_orders"), 1, factor=100).alias("delayed_pct"),
    ).orderBy(F.desc("delayed_pct"), "carrier")


DELAY_BY_CARRIER_SQL = """
SELECT carrier, count(*) AS delivered_orders,
       count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) AS delayed_orders,
       ((2000 * count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) + count(*)) // (2 * count(*)))::DOUBLE / 10
         AS delayed_pct
FROM shipments WHERE delivered_at IS NOT NULL GROUP BY carrier
"""


def delay_by_city(shipments: DataFrame) -> DataFrame:
    """Completed shipments and late percent per destination city, worst first."""
    counts = _completed_late_counts(shipments, "ship_to_city")
    return counts.select(
        "ship_to_city",
        "delivered_orders",
        rounded_ratio(F.col("delayed_orders"), F.col("delivered_orders"), 1, factor=100).alias("delayed_pct"),
    ).orderBy(F.desc("delayed_pct"), "ship_to_city")


DELAY_BY_CITY_SQL = """
SELECT ship_to_city, count(*) AS delivered_orders,
       ((2000 * count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) + count(*)) // (2 * count(*)))::DOUBLE / 10
         AS delayed_pct
FROM shipments WHERE delivered_at IS NOT NULL GROUP BY ship_to_city
"""


def delay_city_carrier_matrix(shipments: DataFrame, carriers: tuple[str, ...] = CANONICAL_CARRIERS) -> DataFrame:
    """Late percent (whole number) of each carrier in each destination city; NULL where a carrier has no traffic.

    One pass of conditional aggregates per city replaces a pivot: the carrier list
    is fixed, so no distinct-values job runs first.
    """
    completed = shipments.where(is_completed())
    aggregates = []
    for carrier in carriers:
        mine = F.col("carrier") == carrier
        aggregates.append(count_where(mine).alias(f"_n_{carrier}"))
        aggregates.append(count_where(mine & is_bucket_late()).alias(f"_late_{carrier}"))
    grouped = completed.groupBy("ship_to_city").agg(*aggregates)
    return grouped.select(
        "ship_to_city",
        *[
            rounded_ratio(F.col(f"_late_{c}"), F.col(f"_n_{c}"), 0, factor=100).alias(f"{c.lower()}_pct")
            for c in carriers
        ],
    ).orderBy("ship_to_city")


DELAY_CITY_CARRIER_MATRIX_SQL = """
WITH g AS (
  SELECT ship_to_city,
         count(*) FILTER (WHERE carrier = 'InHouse') AS n1,
         count(*) FILTER (WHERE carrier = 'InHouse' AND starts_with(delivery_status, 'Late')) AS l1,
         count(*) FILTER (WHERE carrier = 'Parcelwing') AS n2,
         count(*) FILTER (WHERE carrier = 'Parcelwing' AND starts_with(delivery_status, 'Late')) AS l2,
         count(*) FILTER (WHERE carrier = 'Routelane') AS n3,
         count(*) FILTER (WHERE carrier = 'Routelane' AND starts_with(delivery_status, 'Late')) AS l3,
         count(*) FILTER (WHERE carrier = 'Boxhop') AS n4,
         count(*) FILTER (WHERE carrier = 'Boxhop' AND starts_with(delivery_status, 'Late')) AS l4
  FROM shipments WHERE delivered_at IS NOT NULL GROUP BY ship_to_city
)
SELECT ship_to_city,
       CASE WHEN n1 > 0 THEN ((200 * l1 + n1) // (2 * n1))::DOUBLE END AS inhouse_pct,
       CASE WHEN n2 > 0 THEN ((200 * l2 + n2) // (2 * n2))::DOUBLE END AS parcelwing_pct,
       CASE WHEN n3 > 0 THEN ((200 * l3 + n3) // (2 * n3))::DOUBLE END AS routelane_pct,
       CASE WHEN n4 > 0 THEN ((200 * l4 + n4) // (2 * n4))::DOUBLE END AS boxhop_pct
FROM g
"""


def seller_lane_units(order_lines: DataFrame, shop_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Distinct (seller, order, completed shipment state, promise) units with their joined GMV.

    Every input is reduced to its own distinct keys with a multiplicity before the
    join on order_id, so repeated rows multiply GMV as a join of raw rows would,
    without materialising that product.
    """
    lines = order_lines.groupBy("order_id", "seller_id").agg(F.sum(line_gmv()).alias("_gmv"))
    orders = shop_orders.groupBy("order_id", "promised_delivery_date").agg(F.count(F.lit(1)).alias("_order_rows"))
    states = (
        shipments.where(is_completed())
        .groupBy("order_id", "carrier", "ship_to_city", "delivery_status", "delivered_at")
        .agg(F.count(F.lit(1)).alias("_shipment_rows"))
    )
    units = lines.join(orders, "order_id").join(states, "order_id")
    delayed = F.col("delivery_status").isin(*LATE_BUCKETS)
    return units.select(
        "seller_id",
        "order_id",
        "carrier",
        "ship_to_city",
        (F.col("_gmv") * F.col("_order_rows") * F.col("_shipment_rows")).alias("seller_gmv"),
        delayed.alias("is_delayed"),
        F.datediff(F.to_date("delivered_at"), F.col("promised_delivery_date")).alias("delay_days"),
    )


def _seller_lane_groups(units: DataFrame) -> DataFrame:
    delayed = F.col("is_delayed")
    return units.groupBy("seller_id", "carrier", "ship_to_city").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("seller_gmv").alias("_total_gmv"),
        F.sum(F.when(delayed, F.col("seller_gmv"))).alias("_delayed_gmv"),
        count_where(delayed).alias("_delayed_units"),
        F.sum(F.when(delayed, F.col("delay_days"))).alias("_delay_sum"),
        F.count(F.when(delayed, F.col("delay_days"))).alias("_delay_n"),
    )


def seller_lane_performance(
    order_lines: DataFrame, shop_orders: DataFrame, shipments: DataFrame, min_orders: int = 25
) -> DataFrame:
    """Per seller and lane over completed shipments: GMV at risk, late rate and mean delay days."""
    groups = _seller_lane_groups(seller_lane_units(order_lines, shop_orders, shipments)).where(
        F.col("delivered_orders") >= min_orders
    )
    return groups.select(
        "seller_id",
        "carrier",
        "ship_to_city",
        "delivered_orders",
        F.round("_total_gmv", 0).cast("long").alias("total_gmv"),
        F.round(F.coalesce("_delayed_gmv", F.lit(0)), 0).cast("long").alias("delayed_gmv"),
        rounded_ratio(F.col("_delayed_units"), F.col("delivered_orders"), 4).alias("delayed_order_rate"),
        rounded_signed_ratio(F.col("_delay_sum"), F.col("_delay_n"), 2).alias("avg_delay_days"),
    ).orderBy(F.desc("delayed_order_rate"), F.desc("delayed_gmv"))


SELLER_LANE_UNITS_SQL = """
WITH u AS (
  SELECT l.seller_id, l.order_id, s.carrier, s.ship_to_city, s.delivery_status, s.delivered_at, o.promised_delivery_date,
         sum(l.quantity * l.unit_price) AS seller_gmv
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  JOIN shipments s ON s.order_id = l.order_id AND s.delivered_at IS NOT NULL
  GROUP BY ALL
), g AS (
  SELECT seller_id, carrier, ship_to_city, count(*) AS units, sum(seller_gmv) AS total_gmv,
         sum(seller_gmv) FILTER (WHERE delivery_status IN ('Late_1_2d', 'Late_3_5d', 'Late_5p')) AS delayed_gmv,
         count(*) FILTER (WHERE delivery_status IN ('Late_1_2d', 'Late_3_5d', 'Late_5p')) AS delayed_units,
         sum(CAST(delivered_at AS DATE) - promised_delivery_date)
           FILTER (WHERE delivery_status IN ('Late_1_2d', 'Late_3_5d', 'Late_5p')) AS delay_sum,
         count(CAST(delivered_at AS DATE) - promised_delivery_date)
           FILTER (WHERE delivery_status IN ('Late_1_2d', 'Late_3_5d', 'Late_5p')) AS delay_n
  FROM u GROUP BY ALL
)
"""

SELLER_LANE_PERFORMANCE_SQL = SELLER_LANE_UNITS_SQL + """
SELECT seller_id, carrier, ship_to_city, units AS delivered_orders, CAST(round(total_gmv, 0) AS BIGINT) AS total_gmv,
       CAST(round(coalesce(delayed_gmv, 0), 0) AS BIGINT) AS delayed_gmv,
       ((20000 * delayed_units + units) // (2 * units))::DOUBLE / 10000 AS delayed_order_rate,
       CASE WHEN delay_n > 0 THEN sign(delay_sum) * ((200 * abs(delay_sum) + delay_n) // (2 * delay_n))::DOUBLE / 100
       END AS avg_delay_days
FROM g WHERE units >= 25
"""


def seller_lane_support(
    order_lines: DataFrame, shop_orders: DataFrame, shipments: DataFrame, thresholds: tuple[int, ...] = (5, 10, 25, 100)
) -> DataFrame:
    """How many seller-lane groups reach each minimum unit count, and the largest group's size."""
    groups = _seller_lane_groups(seller_lane_units(order_lines, shop_orders, shipments))
    counts = groups.agg(
        F.coalesce(F.max("delivered_orders"), F.lit(0)).alias("max_group_size"),
        *[count_where(F.col("delivered_orders") >= t).alias(f"t{t}") for t in thresholds],
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"t{t}").alias("qualifying_groups")) for t in thresholds])
        ).alias("_t"),
        "max_group_size",
    ).select(
        F.col("_t.threshold").cast("int").alias("threshold"),
        F.col("_t.qualifying_groups").cast("long").alias("qualifying_groups"),
        F.col("max_group_size").cast("long"),
    )


SELLER_LANE_SUPPORT_SQL = SELLER_LANE_UNITS_SQL + """
SELECT CAST(t.threshold AS INTEGER) AS threshold, (SELECT count(*) FROM g WHERE units >= t.threshold) AS qualifying_groups,
       (SELECT coalesce(max(units), 0) FROM g) AS max_group_size
FROM (SELECT unnest([5, 10, 25, 100]) AS threshold) t
"""


def seller_lane_category_delay(order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Late rate and GMV at risk per seller, lane and product category, however small the group.

    A delivery counts in each group for which its order has lines of that seller
    and category, with the GMV of those lines alone. Repeated shipment rows are
    one delivery; lines of unknown products fall in the NULL category.
    """
    lines = (
        order_lines.select("order_id", "seller_id", "product_id", F.coalesce(line_gmv(), F.lit(0)).alias("_gmv"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("order_id", "seller_id", "category")
        .agg(F.sum("_gmv").alias("_gmv"))
    )
    deliveries = shipments.where(is_completed()).distinct().join(shop_orders.select("order_id"), "order_id", "left_semi")
    delayed = F.col("delivery_status").isin(*LATE_BUCKETS)
    groups = lines.join(deliveries, "order_id").groupBy("seller_id", "carrier", "ship_to_city", "category").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_where(delayed).alias("delayed_orders"),
        F.sum("_gmv").alias("_total"),
        F.sum(F.when(delayed, F.col("_gmv")).otherwise(F.lit(0))).alias("_delayed"),
    )
    return groups.select(
        "seller_id",
        "carrier",
        "ship_to_city",
        "category",
        "delivered_orders",
        "delayed_orders",
        rounded_ratio(F.col("delayed_orders"), F.col("delivered_orders"), 4).alias("delayed_order_rate"),
        F.round("_total", 0).cast("long").alias("total_gmv"),
        F.round("_delayed", 0).cast("long").alias("delayed_gmv"),
    )


SELLER_LANE_CATEGORY_DELAY_SQL = """
WITH l AS (
  SELECT l.order_id, l.seller_id, p.category, sum(coalesce(l.quantity * l.unit_price, 0)) AS gmv
  FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id GROUP BY ALL
), d AS (
  SELECT DISTINCT * FROM shipments WHERE delivered_at IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)
), g AS (
  SELECT seller_id, carrier, ship_to_city, category, count(*) AS n, sum(gmv) AS gmv,
         count(*) FILTER (WHERE delivery_status IN ('Late_1_2d', 'Late_3_5d', 'Late_5p')) AS late,
         coalesce(sum(gmv) FILTER (WHERE delivery_status IN ('Late_1_2d', 'Late_3_5d', 'Late_5p')), 0) AS late_gmv
  FROM l JOIN d ON l.order_id = d.order_id GROUP BY 1, 2, 3, 4
)
SELECT seller_id, carrier, ship_to_city, category, n AS delivered_orders, late AS delayed_orders,
       ((20000 * late + n) // (2 * n))::DOUBLE / 10000 AS delayed_order_rate,
       CAST(round(gmv, 0) AS BIGINT) AS total_gmv, CAST(round(late_gmv, 0) AS BIGINT) AS delayed_gmv
FROM g
"""


def not_on_time_orders(shop_orders: DataFrame, shoppers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every order-shopper-shipment match whose shipment is not exactly on time, parcels in transit included."""
    not_on_time = shipments.where(F.col("delivery_status") != "OnTime").select("order_id", "delivered_at")
    return (
        not_on_time.join(shop_orders.select("order_id", "customer_id", "created_at"), "order_id")
        .join(shoppers.select("customer_id", "city"), "customer_id")
        .select("order_id", "delivered_at", "created_at", "city")
    )


NOT_ON_TIME_ORDERS_SQL = """
SELECT o.order_id, s.delivered_at, o.created_at, c.city
FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id JOIN shipments s ON s.order_id = o.order_id
WHERE s.delivery_status <> 'OnTime'
"""


def lane_hotspots(
    shipments: DataFrame, min_rate: float = 0.5, min_orders: int = 30, baseline_excludes: tuple[str, ...] = ("InHouse",)
) -> DataFrame:
    """Flag carrier-city lanes that are late far more often than the pooled third-party baseline."""
    lanes = _completed_late_counts(shipments, "carrier", "ship_to_city")
    rows = F.col("delivered_orders")
    late = F.col("delayed_orders")
    hotspot = (late >= F.lit(min_rate) * rows) & (rows >= min_orders)
    in_baseline = ~hotspot & ~F.col("carrier").isin(*baseline_excludes)
    everything = Window.partitionBy()
    flagged = lanes.withColumn("is_hotspot", hotspot).withColumns(
        {
            "_base_late": F.sum(F.when(in_baseline, late)).over(everything),
            "_base_rows": F.sum(F.when(in_baseline, rows)).over(everything),
        }
    )
    return flagged.select(
        "carrier",
        "ship_to_city",
        "delivered_orders",
        rounded_ratio(late, rows, 1, factor=100).alias("delayed_pct"),
        rounded_ratio(F.col("_base_late"), F.col("_base_rows"), 1, factor=100).alias("baseline_pct"),
        "is_hotspot",
    ).orderBy(F.desc("delayed_pct"), "carrier", "ship_to_city")


LANE_HOTSPOTS_SQL = """
WITH lanes AS (
  SELECT carrier, ship_to_city, count(*) AS n, count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) AS late
  FROM shipments WHERE delivered_at IS NOT NULL GROUP BY ALL
), f AS (SELECT *, (late >= 0.5 * n AND n >= 30) AS is_hotspot FROM lanes),
b AS (SELECT sum(late) AS bl, sum(n) AS bn FROM f WHERE NOT is_hotspot AND carrier <> 'InHouse')
SELECT carrier, ship_to_city, n AS delivered_orders, ((2000 * late + n) // (2 * n))::DOUBLE / 10 AS delayed_pct,
       CASE WHEN bn > 0 THEN ((2000 * bl + bn) // (2 * bn))::DOUBLE / 10 END AS baseline_pct, is_hotspot
FROM f, b
"""


def lane_reassignment_plan(shipments: DataFrame, min_rate: float = 0.5, min_orders: int = 30) -> DataFrame:
    """For each hotspot lane the best other carrier to that city, and what reassigning all of them would bring.

    Alternatives are lanes to the same city with enough completed shipments that
    are no hotspots themselves; the lowest late rate wins, ties go by name. A
    reassigned shipment is taken to be late as often as those of its new lane.
    """
    rows, late = F.col("delivered_orders"), F.col("delayed_orders")
    everything = Window.partitionBy()
    lanes = _completed_late_counts(shipments, "carrier", "ship_to_city").withColumns(
        {
            "late_rate": late / rows,
            "_hotspot": (late >= F.lit(min_rate) * rows) & (rows >= min_orders),
            "_all_late": F.sum(late).over(everything),
            "_all_rows": F.sum(rows).over(everything),
        }
    )
    best = lanes.where(~F.col("_hotspot") & (rows >= min_orders)).groupBy("ship_to_city").agg(F.min(F.struct("late_rate", "carrier")).alias("_best"))
    avoided = F.coalesce(rows * (F.col("late_rate") - F.col("_best.late_rate")), F.lit(0.0))
    plan = lanes.where("_hotspot").join(best, "ship_to_city", "left").withColumn("avoided_late", avoided)
    return plan.select(
        "carrier",
        "ship_to_city",
        "delivered_orders",
        "late_rate",
        F.col("_best.carrier").alias("best_carrier"),
        F.col("_best.late_rate").alias("best_rate"),
        "avoided_late",
        (F.col("_all_late") / F.col("_all_rows")).alias("overall_rate"),
        ((F.col("_all_late") - F.sum("avoided_late").over(everything)) / F.col("_all_rows")).alias("overall_rate_after"),
    )


LANE_REASSIGNMENT_PLAN_SQL = """
WITH lanes AS (
  SELECT carrier, ship_to_city, count(*) AS n, count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) AS late
  FROM shipments WHERE delivered_at IS NOT NULL GROUP BY ALL
), hot AS (SELECT * FROM lanes WHERE late >= 0.5 * n AND n >= 30),
other AS (SELECT ship_to_city, late / n AS rate, carrier FROM lanes WHERE late < 0.5 * n AND n >= 30),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ship_to_city ORDER BY rate, carrier) AS rn FROM other),
plan AS (
  SELECT h.carrier, h.ship_to_city, n AS delivered_orders, late / n AS late_rate, r.carrier AS best_carrier,
         r.rate AS best_rate, coalesce(n * (late / n - r.rate), 0) AS avoided_late
  FROM hot h LEFT JOIN ranked r ON r.ship_to_city = h.ship_to_city AND rn = 1
)
SELECT *, (SELECT sum(late) / sum(n) FROM lanes) AS overall_rate,
       (SELECT sum(late) FROM lanes) / (SELECT sum(n) FROM lanes)
       - (SELECT sum(avoided_late) FROM plan) / (SELECT sum(n) FROM lanes) AS overall_rate_after
FROM plan
"""


def late_rate_change_drivers(shipments: DataFrame) -> DataFrame:
    """Split each month's change in the overall late rate into lanes that changed and parcels that moved between lanes.

    Months are those of delivery and are compared with the calendar month before.
    A lane's rate effect is its change in late rate at its mean share of all
    parcels, its mix effect the change in its share times how much worse than
    average it is. Over all lanes both add up to the overall change. A lane absent
    in one of the months is taken to have its late rate of the other.
    """
    lanes = _completed_late_counts(shipments.withColumn("month", month_start("delivered_at")), "month", "carrier", "ship_to_city")
    rows, late = F.col("delivered_orders"), F.col("delayed_orders")
    in_month = Window.partitionBy("month")
    lanes = lanes.select("month", "carrier", "ship_to_city", (rows / F.sum(rows).over(in_month)).alias("s"), (late / rows).alias("r"))
    totals = lanes.groupBy("month").agg(F.sum(F.col("s") * F.col("r")).alias("total"))
    now = lanes.select("month", "carrier", "ship_to_city", F.col("s").alias("s1"), F.col("r").alias("r1"))
    before = lanes.select(F.add_months("month", 1).alias("month"), "carrier", "ship_to_city", F.col("s").alias("s0"), F.col("r").alias("r0"))
    both = now.join(before, ["month", "carrier", "ship_to_city"], "full").join(totals.withColumnRenamed("total", "t1"), "month")
    both = both.join(totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("t0")), "month")
    s1, s0 = (F.coalesce(name, F.lit(0.0)) for name in ("s1", "s0"))
    r1, r0 = F.coalesce("r1", "r0"), F.coalesce("r0", "r1")
    return both.select(
        month_label("month").alias("month"),
        "carrier",
        "ship_to_city",
        ((r1 - r0) * (s1 + s0) / 2).alias("rate_effect"),
        ((s1 - s0) * ((r1 + r0) / 2 - (F.col("t1") + F.col("t0")) / 2)).alias("mix_effect"),
        (F.col("t1") - F.col("t0")).alias("total_change"),
    )


LATE_RATE_CHANGE_DRIVERS_SQL = """
WITH d AS (SELECT date_trunc('month', delivered_at)::DATE AS m, *, starts_with(delivery_status, 'Late') AS late FROM shipments WHERE delivered_at IS NOT NULL),
l AS (SELECT m, carrier, ship_to_city, count(*) AS n, count(*) FILTER (WHERE late) AS k FROM d GROUP BY ALL),
t AS (SELECT m, count(*) AS n, count(*) FILTER (WHERE late) AS k FROM d GROUP BY ALL),
p AS (SELECT a.m, a.k / a.n AS r1, b.k / b.n AS r0, a.n AS n1, b.n AS n0, b.m AS pm FROM t a JOIN t b ON b.m = a.m - INTERVAL 1 MONTH),
x AS (
  SELECT p.*, c.carrier, c.ship_to_city, coalesce(l1.n, 0) / n1 AS s1, coalesce(l0.n, 0) / n0 AS s0, l1.k / l1.n AS q1, l0.k / l0.n AS q0
  FROM p CROSS JOIN (SELECT DISTINCT carrier, ship_to_city FROM l) c
  LEFT JOIN l l1 ON l1.m = p.m AND l1.carrier = c.carrier AND l1.ship_to_city = c.ship_to_city
  LEFT JOIN l l0 ON l0.m = p.pm AND l0.carrier = c.carrier AND l0.ship_to_city = c.ship_to_city
  WHERE l1.n IS NOT NULL OR l0.n IS NOT NULL
)
SELECT strftime(m, '%Y-%m-01') AS month, carrier, ship_to_city,
       (coalesce(q1, q0) - coalesce(q0, q1)) * (s1 + s0) / 2 AS rate_effect,
       (s1 - s0) * ((coalesce(q1, q0) + coalesce(q0, q1)) / 2 - (r1 + r0) / 2) AS mix_effect, r1 - r0 AS total_change
FROM x
"""


def carrier_coverage(shipments: DataFrame) -> DataFrame:
    """Destination cities each carrier serves, counted and listed in code-point order."""
    return shipments.groupBy("carrier").agg(
        F.countDistinct("ship_to_city").alias("n_cities"),
        F.array_join(F.array_sort(F.collect_set("ship_to_city")), ",").alias("cities"),
    )


CARRIER_COVERAGE_SQL = """
SELECT carrier, count(DISTINCT ship_to_city) AS n_cities,
       array_to_string(list_sort(list_distinct(list(ship_to_city))), ',') AS cities
FROM shipments GROUP BY carrier
"""


def carrier_monthly_delay_trend(shipments: DataFrame) -> DataFrame:
    """Monthly late rate per carrier over completed deliveries, by month of delivery."""
    counts = _completed_late_counts(
        shipments.withColumn("month", month_label("delivered_at")), "carrier", "month"
    )
    return counts.select(
        "carrier",
        "month",
        "delivered_orders",
        "delayed_orders",
        rounded_ratio(F.col("delayed_orders"), F.col("delivered_orders"), 1, factor=100).alias("delayed_pct"),
    ).orderBy("carrier", "month")


CARRIER_MONTHLY_DELAY_TREND_SQL = """
SELECT carrier, strftime(delivered_at, '%Y-%m-01') AS month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) AS delayed_orders,
       ((2000 * count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) + count(*)) // (2 * count(*)))::DOUBLE / 10
         AS delayed_pct
FROM shipments WHERE delivered_at IS NOT NULL GROUP BY 1, 2
"""


def days_past_promise(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Completed shipment rows of existing orders with calendar days from the promise to delivery."""
    promises = shop_orders.select("order_id", "promised_delivery_date").distinct()
    return (
        shipments.where(is_completed())
        .select("order_id", "carrier", "delivered_at")
        .join(promises, "order_id")
        .select(
            "order_id",
            "carrier",
            F.datediff(F.to_date("delivered_at"), F.col("promised_delivery_date")).alias("days_past_promise"),
        )
    )


def delay_days_distribution(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Histogram of delivery days relative to the promised day, per carrier."""
    return (
        days_past_promise(shipments, shop_orders)
        .groupBy("carrier", "days_past_promise")
        .agg(F.count(F.lit(1)).alias("shipments"))
        .orderBy("carrier", F.asc_nulls_last("days_past_promise"))
    )


DELAY_DAYS_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT order_id, promised_delivery_date FROM shop_orders)
SELECT s.carrier, CAST(CAST(s.delivered_at AS DATE) - o.promised_delivery_date AS INTEGER) AS days_past_promise,
       count(*) AS shipments
FROM shipments s JOIN o ON s.order_id = o.order_id
WHERE s.delivered_at IS NOT NULL GROUP BY 1, 2
"""


def seller_scorecard(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per seller over the whole history: orders, GMV, fees and the late rate of completed orders."""
    per_seller_order = order_lines.groupBy("seller_id", "order_id").agg(
        F.sum(line_gmv()).alias("_gmv"), F.sum(line_fee()).alias("_fee")
    )
    outcomes = (
        shipments.where(is_completed())
        .groupBy("order_id")
        .agg(F.lit(1).alias("_completed"), F.max(F.when(is_bucket_late(), 1).otherwise(0)).alias("_late"))
    )
    grouped = per_seller_order.join(outcomes, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_gmv").cast("decimal(38,2)").alias("gmv"),
        F.sum("_fee").cast("decimal(38,6)").alias("platform_fee"),
        F.coalesce(F.sum("_completed"), F.lit(0)).cast("long").alias("completed_orders"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late_orders"),
    )
    return grouped.withColumn("late_rate", rounded_ratio(F.col("late_orders"), F.col("completed_orders"), 4))


SELLER_SCORECARD_SQL = """
WITH so AS (
  SELECT seller_id, order_id, sum(quantity * unit_price) AS gmv, sum(quantity * unit_price * platform_fee_pct) AS fee
  FROM order_lines GROUP BY 1, 2
), oc AS (
  SELECT order_id, max(CASE WHEN starts_with(delivery_status, 'Late') THEN 1 ELSE 0 END) AS late
  FROM shipments WHERE delivered_at IS NOT NULL GROUP BY 1
), g AS (
  SELECT so.seller_id, count(*) AS orders, CAST(sum(so.gmv) AS DECIMAL(38,2)) AS gmv,
         CAST(sum(so.fee) AS DECIMAL(38,6)) AS platform_fee,
         count(oc.order_id) AS completed_orders, CAST(coalesce(sum(oc.late), 0) AS BIGINT) AS late_orders
  FROM so LEFT JOIN oc ON so.order_id = oc.order_id GROUP BY 1
)
SELECT *, CASE WHEN completed_orders > 0
               THEN ((20000 * late_orders + completed_orders) // (2 * completed_orders))::DOUBLE / 10000 END AS late_rate
FROM g
"""


def delivery_lead_time_by_lane(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per carrier-destination lane: completed shipments, mean days from order to delivery and to the promise.

    Separates lanes that are slow from lanes that miss tight promises: a lane can
    have a long lead time and still deliver by the promise, or the reverse.
    Completed shipment rows of existing orders count (repeated order rows once).
    Means are exact ratios of integer day sums, rounded half away from zero to
    two decimals; the late share is delivery after the promised day.
    """
    orders = shop_orders.select("order_id", "created_at", "promised_delivery_date").distinct()
    rows = shipments.where(is_completed()).select("order_id", "carrier", "ship_to_city", "delivered_at").join(orders, "order_id")
    lead = F.datediff(F.to_date("delivered_at"), F.to_date("created_at"))
    promised = F.datediff(F.col("promised_delivery_date"), F.to_date("created_at"))
    grouped = rows.groupBy("carrier", "ship_to_city").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(lead).alias("_lead"),
        F.sum(promised).alias("_promised"),
        F.count(promised).alias("_with_promise"),
        count_where(F.to_date("delivered_at") > F.col("promised_delivery_date")).alias("_late"),
    )
    return grouped.select(
        "carrier",
        "ship_to_city",
        "delivered_orders",
        rounded_signed_ratio(F.col("_lead"), F.col("delivered_orders"), 2).alias("avg_lead_days"),
        rounded_signed_ratio(F.col("_promised"), F.col("_with_promise"), 2).alias("avg_promised_days"),
        rounded_ratio(F.col("_late"), F.col("delivered_orders"), 4).alias("late_by_date_rate"),
    ).orderBy(F.desc("avg_lead_days"), "carrier", "ship_to_city")


DELIVERY_LEAD_TIME_BY_LANE_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, promised_delivery_date FROM shop_orders),
r AS (
  SELECT s.carrier, s.ship_to_city, CAST(s.delivered_at AS DATE) - CAST(o.created_at AS DATE) AS lead,
         o.promised_delivery_date - CAST(o.created_at AS DATE) AS promised,
         CAST(s.delivered_at AS DATE) > o.promised_delivery_date AS late
  FROM shipments s JOIN o ON s.order_id = o.order_id WHERE s.delivered_at IS NOT NULL
), g AS (
  SELECT carrier, ship_to_city, count(*) AS n, sum(lead) AS lead, sum(promised) AS promised, count(promised) AS np,
         count(*) FILTER (WHERE late) AS late
  FROM r GROUP BY 1, 2
)
SELECT carrier, ship_to_city, n AS delivered_orders,
       sign(lead) * ((200 * abs(lead) + n) // (2 * n))::DOUBLE / 100 AS avg_lead_days,
       CASE WHEN np > 0 THEN sign(promised) * ((200 * abs(promised) + np) // (2 * np))::DOUBLE / 100 END AS avg_promised_days,
       ((20000 * late + n) // (2 * n))::DOUBLE / 10000 AS late_by_date_rate
FROM g
"""
