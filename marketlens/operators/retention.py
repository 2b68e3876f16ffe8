"""Retention reports: cumulative repeat rates, 90-day repeat after the first delivery, cohorts and lifetimes.

Per-customer work is always aggregated to at most one row per customer and
month before a window or a customer join, so a bulk-buying account with a third
of all orders becomes a handful of rows. Windows partitioned by customer then
see at most one row per month of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import OUTCOME_STATUSES, count_where, line_gmv, month_label, month_start, rounded_ratio
from marketlens.operators.facts import ORDER_FACTS_SQL, UNKNOWN, order_line_summary
from marketlens.operators.revenue import order_gmv


def monthly_repeat_rate(shop_orders: DataFrame, min_delivered: int = 2) -> DataFrame:
    """Share of each month's active customers with at least ``min_delivered`` Delivered order rows so far."""
    customer_months = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_label("created_at").alias("month"))
        .agg(count_where(F.col("status") == "Delivered").alias("_delivered"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = customer_months.withColumn("_cum", F.sum("_delivered").over(so_far))
    grouped = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"), count_where(F.col("_cum") >= min_delivered).alias("repeat_customers")
    )
    return grouped.withColumn(
        "repeat_purchase_rate", rounded_ratio(F.col("repeat_customers"), F.col("active_customers"), 4)
    ).orderBy("month")


MONTHLY_REPEAT_RATE_SQL = """
WITH cm AS (
  SELECT customer_id, strftime(created_at, '%Y-%m-01') AS month, count(*) FILTER (WHERE status = 'Delivered') AS d
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2
), c AS (SELECT *, sum(d) OVER (PARTITION BY customer_id ORDER BY month) AS cum FROM cm)
SELECT month, count(*) AS active_customers, count(*) FILTER (WHERE cum >= 2) AS repeat_customers,
       ((20000 * count(*) FILTER (WHERE cum >= 2) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS repeat_purchase_rate
FROM c GROUP BY month
"""


def monthly_city_scorecard(
    shop_orders: DataFrame,
    shoppers: DataFrame,
    order_lines: DataFrame,
    min_delivered: int = 2,
    order_totals: DataFrame | None = None,
) -> DataFrame:
    """Per order month and buyer city: GMV, orders, customers and cumulative repeat-purchase rate.

    The base is every order row matched to every shopper row of its customer, with
    the order's total GMV attached. Orders are folded to (customer, month) first;
    shopper copies then scale the counts and GMV by their multiplicity. Until the
    rows are folded they hold numbers and dates only, so that sorting them takes little memory.
    ``order_totals`` may pass the per-order GMV view when it is already registered.
    """
    per_order = order_totals if order_totals is not None else order_gmv(order_lines)
    totals = per_order.select("order_id", F.col("gmv").alias("_order_gmv"))
    customer_months = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", (F.col("status") == "Delivered").alias("_is_delivered"), month_start("created_at").alias("month"))
        .join(totals, "order_id", "left")
        .groupBy("customer_id", "month")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            count_where(F.col("_is_delivered")).alias("_delivered"),
            F.sum("_order_gmv").alias("_gmv"),
        )
    )
    homes = shoppers.groupBy("customer_id", "city").agg(F.count(F.lit(1)).alias("_copies"))
    base = customer_months.join(homes, "customer_id").select(
        "customer_id",
        "month",
        "city",
        (F.col("_rows") * F.col("_copies")).alias("_rows"),
        (F.col("_delivered") * F.col("_copies")).alias("_delivered"),
        (F.col("_gmv") * F.col("_copies")).alias("_gmv"),
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = base.withColumn("_repeat", F.sum("_delivered").over(so_far) >= min_delivered)
    grouped = flagged.groupBy("month", "city").agg(
        F.round(F.sum("_gmv"), 0).cast("long").alias("gmv"),
        F.sum("_rows").cast("long").alias("number_of_orders"),
        F.count(F.lit(1)).alias("unique_customers"),
        count_where(F.col("_repeat")).alias("_repeat_customers"),
    )
    return grouped.select(
        month_label("month").alias("month"),
        "city",
        "gmv",
        "number_of_orders",
        "unique_customers",
        F.coalesce(rounded_ratio(F.col("_repeat_customers"), F.col("unique_customers"), 4), F.lit(0.0)).alias(
            "repeat_purchase_rate"
        ),
    ).orderBy("month", "city")


MONTHLY_CITY_SCORECARD_SQL = """
WITH og AS (SELECT order_id, sum(quantity * unit_price) AS gmv FROM order_lines GROUP BY 1),
base AS (
  SELECT o.customer_id, c.city, strftime(o.created_at, '%Y-%m-01') AS month, o.status, og.gmv
  FROM shop_orders o JOIN shoppers c ON o.customer_id = c.customer_id LEFT JOIN og ON o.order_id = og.order_id
), cm AS (
  SELECT customer_id, city, month, count(*) AS n, count(*) FILTER (WHERE status = 'Delivered') AS d, sum(gmv) AS gmv
  FROM base GROUP BY ALL
), f AS (SELECT *, sum(d) OVER (PARTITION BY customer_id ORDER BY month) >= 2 AS rep FROM cm)
SELECT month, city, CAST(round(sum(gmv), 0) AS BIGINT) AS gmv, CAST(sum(n) AS BIGINT) AS number_of_orders,
       count(*) AS unique_customers,
       ((20000 * count(*) FILTER (WHERE rep) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS repeat_purchase_rate
FROM f GROUP BY month, city
"""


def first_delivery_anchors(shop_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each customer's first Delivered order that has an outcome shipment, with its worst outcome status.

    Columns: customer_id, anchor_order_id, anchor_at, delivery_status. The anchor
    is picked by a min-aggregate on (created_at, order_id), which is combined
    map-side; no window holds a customer's full history.
    """
    severity = F.array_position(F.array(*[F.lit(s) for s in OUTCOME_STATUSES]), F.col("delivery_status"))
    worst = (
        shipments.where(F.col("delivery_status").isin(*OUTCOME_STATUSES))
        .groupBy("order_id")
        .agg(F.max(severity).alias("_severity"))
    )
    candidates = (
        shop_orders.where((F.col("status") == "Delivered") & F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", "created_at")
        .join(worst, "order_id")
    )
    first = candidates.groupBy("customer_id").agg(
        F.min(F.struct("created_at", "order_id", "_severity")).alias("_first")
    )
    statuses = F.array(*[F.lit(s) for s in OUTCOME_STATUSES])
    return first.select(
        "customer_id",
        F.col("_first.order_id").alias("anchor_order_id"),
        F.col("_first.created_at").alias("anchor_at"),
        F.element_at(statuses, F.col("_first._severity").cast("int")).alias("delivery_status"),
    )


def anchored_repeat_flags(shop_orders: DataFrame, shipments: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Anchors with ``repeated``: another order of the customer created in (anchor, anchor + horizon days].

    Orders are first reduced to the earliest and latest time of each customer and
    day, so a bulk buyer brings a row for each day to the join. A day counts if it
    ends after the anchor and begins within the horizon; for a horizon of a day or
    more that is the case exactly when one of its orders lies between.
    """
    if horizon_days < 1:
        raise ValueError("the horizon must be at least one day")
    anchors = first_delivery_anchors(shop_orders, shipments)
    window_end = F.col("anchor_at") + F.make_dt_interval(F.lit(horizon_days))
    days = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.to_date("created_at").alias("day"))
        .agg(F.min("created_at").alias("earliest"), F.max("created_at").alias("latest"))
    )
    within = (F.col("latest") > F.col("anchor_at")) & (F.col("earliest") <= window_end)
    return anchors.join(days, "customer_id", "left").groupBy(*anchors.columns).agg(F.coalesce(F.max(within), F.lit(False)).alias("repeated"))


def _repeat_rates(flags: DataFrame, key: F.Column, name: str) -> DataFrame:
    grouped = flags.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("customers"), count_where(F.col("repeated")).alias("repeated_customers")
    )
    return grouped.withColumn("repeat_rate_90d", rounded_ratio(F.col("repeated_customers"), F.col("customers"), 4))


def first_order_delay_repeat(shop_orders: DataFrame, shipments: DataFrame, horizon_days: int = 90) -> DataFrame:
    """90-day repeat rate of customers whose first delivered order was on time against late."""
    flags = anchored_repeat_flags(shop_orders, shipments, horizon_days)
    status = F.when(F.col("delivery_status") == "OnTime", "OnTime").otherwise("Delayed")
    return _repeat_rates(flags, status, "first_order_delay_status").orderBy("first_order_delay_status")


def repeat_by_delay_severity(shop_orders: DataFrame, shipments: DataFrame, horizon_days: int = 90) -> DataFrame:
    """90-day repeat rate split by the exact outcome status of the first delivered order."""
    flags = anchored_repeat_flags(shop_orders, shipments, horizon_days)
    return _repeat_rates(flags, F.col("delivery_status"), "delivery_status").orderBy("delivery_status")


ANCHORED_REPEAT_FLAGS_SQL = """
WITH worst AS (
  SELECT order_id, max(CASE delivery_status WHEN 'OnTime' THEN 1 WHEN 'Late_1_2d' THEN 2 WHEN 'Late_3_5d' THEN 3
                        WHEN 'Late_5p' THEN 4 END) AS sev
  FROM shipments WHERE delivery_status IN ('OnTime', 'Late_1_2d', 'Late_3_5d', 'Late_5p') GROUP BY 1
), cand AS (
  SELECT o.customer_id, o.order_id, o.created_at, w.sev,
         row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at, o.order_id) AS rn
  FROM shop_orders o JOIN worst w ON o.order_id = w.order_id
  WHERE o.status = 'Delivered' AND o.customer_id IS NOT NULL
), a AS (
  SELECT customer_id, order_id AS anchor_id, created_at AS t0,
         ['OnTime', 'Late_1_2d', 'Late_3_5d', 'Late_5p'][sev] AS delivery_status
  FROM cand WHERE rn = 1
), f AS (
  SELECT a.*, EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = a.customer_id AND o.order_id <> a.anchor_id
                      AND o.created_at > a.t0 AND o.created_at <= a.t0 + INTERVAL 90 DAY) AS repeated
  FROM a
)
"""

FIRST_ORDER_DELAY_REPEAT_SQL = ANCHORED_REPEAT_FLAGS_SQL + """
SELECT CASE WHEN delivery_status = 'OnTime' THEN 'OnTime' ELSE 'Delayed' END AS first_order_delay_status,
       count(*) AS customers, count(*) FILTER (WHERE repeated) AS repeated_customers,
       ((20000 * count(*) FILTER (WHERE repeated) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS repeat_rate_90d
FROM f GROUP BY 1
"""

REPEAT_BY_DELAY_SEVERITY_SQL = ANCHORED_REPEAT_FLAGS_SQL + """
SELECT delivery_status, count(*) AS customers, count(*) FILTER (WHERE repeated) AS repeated_customers,
       ((20000 * count(*) FILTER (WHERE repeated) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS repeat_rate_90d
FROM f GROUP BY 1
"""


def cohort_retention_matrix(shop_orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort with an order in each later month, zero months included.

    Customers are reduced to distinct active months; the cohort is the earliest
    of them. Everything after that is a (cohort, month) grid of at most
    months x months cells, filled from a left join; the grid runs to the last
    month with any order (a scalar subquery).
    """
    active = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("created_at").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    cells = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .withColumn("months_since", F.months_between("month", "cohort").cast("int"))
    )
    last_month = shop_orders.agg(F.max(month_start("created_at"))).scalar()
    sizes = cells.where(F.col("months_since") == 0).select("cohort", F.col("active_customers").alias("cohort_size"))
    grid = sizes.select(
        "cohort",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort").cast("int"))).alias("months_since"),
    )
    return (
        grid.join(cells.select("cohort", "months_since", "active_customers"), ["cohort", "months_since"], "left")
        .select(
            F.date_format("cohort", "yyyy-MM-dd").alias("cohort_month"),
            F.col("months_since").cast("int"),
            F.col("cohort_size").cast("long"),
            F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
            rounded_ratio(F.coalesce("active_customers", F.lit(0)), F.col("cohort_size"), 4).alias("retention"),
        )
        .orderBy("cohort_month", "months_since")
    )


COHORT_RETENTION_MATRIX_SQL = """
WITH act AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM shop_orders WHERE customer_id IS NOT NULL
), coh AS (SELECT customer_id, min(month) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM coh GROUP BY 1),
cells AS (SELECT c.cohort, a.month, count(*) AS active FROM act a JOIN coh c USING (customer_id) GROUP BY 1, 2),
last AS (SELECT CAST(date_trunc('month', max(created_at)) AS DATE) AS last_month FROM shop_orders),
grid AS (
  SELECT s.cohort, s.size, CAST(ms AS INTEGER) AS months_since
  FROM sizes s, last, range(0, CAST(date_diff('month', s.cohort, last.last_month) AS BIGINT) + 1) r(ms)
)
SELECT strftime(g.cohort, '%Y-%m-%d') AS cohort_month, g.months_since, g.size AS cohort_size,
       coalesce(c.active, 0) AS active_customers,
       ((20000 * coalesce(c.active, 0) + g.size) // (2 * g.size))::DOUBLE / 10000 AS retention
FROM grid g LEFT JOIN cells c ON c.cohort = g.cohort AND c.month = g.cohort + to_months(g.months_since)
"""


def customer_lifetime_summary(shop_orders: DataFrame, order_lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row per customer: first and last order, order counts by outcome, lifetime GMV and repeat flag."""
    orders = shop_orders.where(F.col("customer_id").isNotNull()).distinct()
    gmv = order_lines.groupBy("order_id").agg(F.sum(line_gmv()).alias("_gmv"))
    per_customer = (
        orders.join(gmv, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            F.count(F.lit(1)).alias("orders"),
            count_where(F.col("status") == "Delivered").alias("delivered_orders"),
            count_where(F.col("status") == "Cancelled").alias("cancelled_orders"),
            F.coalesce(F.sum("_gmv"), F.lit(0)).cast("decimal(38,2)").alias("gmv"),
        )
        .withColumn("is_repeat", F.col("delivered_orders") >= 2)
    )
    homes = shoppers.select("customer_id", F.col("city").alias("home_city")).distinct()
    return per_customer.join(homes, "customer_id", "left")


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL),
g AS (SELECT order_id, sum(quantity * unit_price) AS gmv FROM order_lines GROUP BY 1),
c AS (
  SELECT o.customer_id, min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at, count(*) AS orders,
         count(*) FILTER (WHERE o.status = 'Delivered') AS delivered_orders,
         count(*) FILTER (WHERE o.status = 'Cancelled') AS cancelled_orders,
         CAST(coalesce(sum(g.gmv), 0) AS DECIMAL(38,2)) AS gmv
  FROM o LEFT JOIN g ON o.order_id = g.order_id GROUP BY 1
)
SELECT c.*, c.delivered_orders >= 2 AS is_repeat, h.city AS home_city
FROM c LEFT JOIN (SELECT DISTINCT customer_id, city FROM shoppers) h ON c.customer_id = h.customer_id
"""


def repeat_by_first_order_city(
    shop_orders: DataFrame, shipments: DataFrame, shoppers: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """The 90-day repeat rate after the first delivery, split by buyer city and by on-time or late.

    Checks that the effect of a late first delivery on repeat business holds
    within cities and is not a difference between cities. Anchors, statuses and
    the repeat window are those of ``first_order_delay_repeat``; a customer
    without a shopper row or city is 'Unknown'.
    """
    flags = anchored_repeat_flags(shop_orders, shipments, horizon_days)
    homes = shoppers.select("customer_id", "city").distinct()
    rows = flags.join(homes, "customer_id", "left")
    grouped = rows.groupBy(
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        F.when(F.col("delivery_status") == "OnTime", "OnTime").otherwise("Delayed").alias("first_order_delay_status"),
    ).agg(F.count(F.lit(1)).alias("customers"), count_where(F.col("repeated")).alias("repeated_customers"))
    return grouped.withColumn(
        "repeat_rate_90d", rounded_ratio(F.col("repeated_customers"), F.col("customers"), 4)
    ).orderBy("city", "first_order_delay_status")


REPEAT_BY_FIRST_ORDER_CITY_SQL = ANCHORED_REPEAT_FLAGS_SQL + """
SELECT coalesce(h.city, 'Unknown') AS city,
       CASE WHEN f.delivery_status = 'OnTime' THEN 'OnTime' ELSE 'Delayed' END AS first_order_delay_status,
       count(*) AS customers, count(*) FILTER (WHERE f.repeated) AS repeated_customers,
       ((20000 * count(*) FILTER (WHERE f.repeated) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS repeat_rate_90d
FROM f LEFT JOIN (SELECT DISTINCT customer_id, city FROM shoppers) h ON f.customer_id = h.customer_id
GROUP BY 1, 2
"""


def _waiting_customers(shop_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Anchors with ``next_at``, when the customer ordered again after the anchor (NULL: not yet), and ``is_late``.

    Orders of later days are reduced to the first of each customer and day before
    the join, and those of the anchor's own day are joined by customer and day, so
    a bulk buyer's orders never meet in one task.
    """
    anchors = first_delivery_anchors(shop_orders, shipments).withColumn("day", F.to_date("anchor_at"))
    orders = shop_orders.where(F.col("customer_id").isNotNull()).select("customer_id", "created_at", F.to_date("created_at").alias("day"))
    same_day = orders.join(anchors.select("customer_id", "day", "anchor_at"), ["customer_id", "day"]).where("created_at > anchor_at")
    days = orders.groupBy("customer_id", "day").agg(F.min("created_at").alias("created_at"))
    later = days.join(anchors.select("customer_id", F.col("day").alias("_anchor_day")), "customer_id").where("day > _anchor_day")
    following = same_day.select("customer_id", "created_at").union(later.select("customer_id", "created_at"))
    following = following.groupBy("customer_id").agg(F.min("created_at").alias("next_at"))
    return anchors.join(following, "customer_id", "left").withColumn("is_late", F.col("delivery_status") != "OnTime").drop("day")


def first_delay_effect_adjusted(
    shop_orders: DataFrame,
    shipments: DataFrame,
    order_lines: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    horizons: tuple[int, ...] = (90, 180, 365),
) -> DataFrame:
    """What a late first delivery does to repeat orders, comparing customers of the same city and first-order category.

    Direct standardisation: the repeat rates of on-time and of late customers are
    taken within each city and category and averaged with all its customers as
    weights. A customer counts for a horizon only if all of it has been observed.
    Cities and categories that lack one of the two kinds are set aside and counted.
    """
    customers = _waiting_customers(shop_orders, shipments)
    homes = shoppers.groupBy("customer_id").agg(F.min("city").alias("city"))
    lines = order_line_summary(order_lines.join(customers.select(F.col("anchor_order_id").alias("order_id")), "order_id", "left_semi"), products)
    latest = shop_orders.agg(F.max("created_at").alias("latest"))
    each_horizon = F.explode(F.array(*map(F.lit, horizons))).alias("horizon_days")
    until = F.col("anchor_at") + F.make_dt_interval(F.col("horizon_days"))
    observed = (
        customers.join(homes, "customer_id", "left")
        .join(lines.withColumnRenamed("order_id", "anchor_order_id"), "anchor_order_id", "left")
        .select("anchor_at", "next_at", "is_late", F.coalesce("city", F.lit(UNKNOWN)).alias("city"), F.coalesce("_category", F.lit(UNKNOWN)).alias("category"), each_horizon)
        .where(until <= latest.scalar())
        .withColumn("repeated", F.coalesce(F.col("next_at") <= until, F.lit(False)))
    )
    late, repeated = F.col("is_late"), F.col("repeated")
    strata = observed.groupBy("horizon_days", "city", "category").agg(
        F.count(F.lit(1)).alias("n"),
        (count_where(~late & repeated) / F.nullif(count_where(~late), F.lit(0))).alias("ontime"),
        (count_where(late & repeated) / F.nullif(count_where(late), F.lit(0))).alias("delayed"),
    )
    compared = F.col("ontime").isNotNull() & F.col("delayed").isNotNull()
    weight = F.when(compared, F.col("n"))
    rates = strata.groupBy("horizon_days").agg(
        F.sum(weight).alias("customers"),
        F.sum(F.when(~compared, F.col("n"))).alias("set_aside"),
        (F.sum(weight * F.col("ontime")) / F.sum(weight)).alias("ontime_rate"),
        (F.sum(weight * F.col("delayed")) / F.sum(weight)).alias("delayed_rate"),
    )
    return latest.select(each_horizon).join(rates, "horizon_days", "left").select(
        "horizon_days",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("customers", "set_aside")],
        "ontime_rate",
        "delayed_rate",
        (F.col("delayed_rate") - F.col("ontime_rate")).alias("effect"),
    )


def time_to_second_order(shop_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """How many customers still wait with their next order, day by day after an on-time or a late first delivery.

    A Kaplan-Meier estimate: a customer is at risk on every full day observed until
    they order again, so customers observed only briefly count as long as they were
    seen and not as lost. Each customer is reduced to the day they leave; the
    numbers at risk are running sums over days.
    """
    latest = shop_orders.agg(F.max("created_at")).scalar()
    day = 24 * 60 * 60 * 1_000_000
    observed = F.floor(F.timestamp_diff("MICROSECOND", F.col("anchor_at"), latest) / day)
    again = F.ceil(F.timestamp_diff("MICROSECOND", F.col("anchor_at"), F.col("next_at")) / day)
    status = F.when(F.col("is_late"), "Delayed").otherwise("OnTime").alias("first_order_delay_status")
    customers = _waiting_customers(shop_orders, shipments).select(status, observed.alias("_observed"), again.alias("_again"))
    last_day = F.least("_observed", "_again").cast("int")
    left = customers.groupBy("first_order_delay_status", last_day.alias("day")).agg(F.count(F.lit(1)).alias("_left"), count_where(F.col("_again") <= F.col("_observed")).alias("reordered"))
    left = left.where("day > 0")
    days = left.groupBy("first_order_delay_status").agg(F.max("day").alias("_last")).select("first_order_delay_status", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("day"))
    by_day = Window.partitionBy("first_order_delay_status").orderBy("day")
    at_risk = F.sum(F.coalesce("_left", F.lit(0))).over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counted = days.join(left, ["first_order_delay_status", "day"], "left").withColumn("at_risk", at_risk).withColumn("reordered", F.coalesce("reordered", F.lit(0)))
    waiting = F.product(1 - F.col("reordered") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select("first_order_delay_status", "day", "at_risk", "reordered", waiting.alias("share_waiting"))


_ANCHORS_WITH_NEXT_SQL = """
anchors AS (
  SELECT customer_id, order_id, created_at AS anchor_at, sev FROM (
    SELECT o.*, w.sev, row_number() OVER (PARTITION BY customer_id ORDER BY created_at, o.order_id) AS rn
    FROM shop_orders o JOIN (
      SELECT order_id, max(CASE delivery_status WHEN 'OnTime' THEN 0 ELSE 1 END) AS sev FROM shipments
      WHERE delivery_status IN ('OnTime', 'Late_1_2d', 'Late_3_5d', 'Late_5p') GROUP BY 1) w ON w.order_id = o.order_id
    WHERE status = 'Delivered' AND customer_id IS NOT NULL) WHERE rn = 1
), waiting AS (
  SELECT a.*, (SELECT min(created_at) FROM shop_orders o WHERE o.customer_id = a.customer_id AND o.created_at > a.anchor_at) AS next_at,
         (SELECT max(created_at) FROM shop_orders) AS latest
  FROM anchors a
)"""

TIME_TO_SECOND_ORDER_SQL = f"""
WITH {_ANCHORS_WITH_NEXT_SQL}, days AS (SELECT unnest(range(1, 1200)) AS day), c AS (
  SELECT CASE WHEN sev = 0 THEN 'OnTime' ELSE 'Delayed' END AS first_order_delay_status, CAST(day AS INTEGER) AS day,
         count(*) AS at_risk, count(*) FILTER (WHERE next_at <= anchor_at + to_days(day::INTEGER)) AS reordered
  FROM waiting JOIN days ON anchor_at + to_days(day::INTEGER) <= latest
       AND (next_at IS NULL OR next_at > anchor_at + to_days(day::INTEGER - 1))
  GROUP BY ALL
)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY first_order_delay_status ORDER BY day) AS share_waiting FROM c
"""

FIRST_DELAY_EFFECT_ADJUSTED_SQL = f"""
WITH {_ANCHORS_WITH_NEXT_SQL}, facts AS ({ORDER_FACTS_SQL}), h AS (SELECT unnest([90, 180, 365]) AS h), g AS (
  SELECT h, city, category, count(*) AS n, avg(CASE WHEN next_at <= anchor_at + to_days(h) THEN 1 ELSE 0 END) FILTER (WHERE sev = 0) AS o,
         avg(CASE WHEN next_at <= anchor_at + to_days(h) THEN 1 ELSE 0 END) FILTER (WHERE sev = 1) AS d
  FROM waiting w JOIN facts f ON f.order_id = w.order_id JOIN h ON anchor_at + to_days(h) <= latest GROUP BY ALL
)
SELECT CAST(h.h AS INTEGER) AS horizon_days, CAST(coalesce(sum(n) FILTER (WHERE o + d IS NOT NULL), 0) AS BIGINT) AS customers,
       CAST(coalesce(sum(n) FILTER (WHERE o + d IS NULL), 0) AS BIGINT) AS set_aside,
       sum(n * o) FILTER (WHERE o + d IS NOT NULL) / sum(n) FILTER (WHERE o + d IS NOT NULL) AS ontime_rate,
       sum(n * d) FILTER (WHERE o + d IS NOT NULL) / sum(n) FILTER (WHERE o + d IS NOT NULL) AS delayed_rate,
       delayed_rate - ontime_rate AS effect
FROM h LEFT JOIN g ON g.h = h.h GROUP BY h.h
"""
