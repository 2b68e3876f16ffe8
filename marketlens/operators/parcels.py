"""Parcels over time: the history of their states, and how many are under way each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flag, is_bucket_late, is_completed, month_label
from marketlens.operators.facts import chosen_shipments

STATE = ("carrier", "ship_to_city", "delivery_status", "delivered_at")
HISTORY_COLUMNS = ("order_id", "version", *STATE, "valid_from", "valid_to", "is_current")


def shipment_status_history(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state each order's parcel has had, with the time from which and until which it held.

    The snapshot's state comes first and holds since an unknown time (NULL), the
    states of the change feed follow by the time they were recorded. Of several
    recorded at the same time the last event counts, and a state that repeats the
    one before it opens no new version. Feed order and repeated events make no
    difference.
    """
    event = F.struct("update_id", *STATE)
    recorded = updates.groupBy("order_id", F.col("updated_at").alias("valid_from")).agg(F.max(event).alias("_event"))
    states = recorded.select("order_id", "valid_from", F.struct(*[F.col(f"_event.{name}").alias(name) for name in STATE]).alias("_state"))
    first = chosen_shipments(shipments).select("order_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.struct(*STATE).alias("_state"))
    # One order has a handful of events, so each window is small.
    ordered = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("valid_from"))
    is_new = (F.row_number().over(ordered) == 1) | ~F.col("_state").eqNullSafe(F.lag("_state").over(ordered))
    changes = first.unionByName(states).withColumn("_new", is_new).where("_new")
    until = F.lead("valid_from").over(ordered)
    return changes.withColumns({"version": F.row_number().over(ordered), "valid_to": until, "is_current": until.isNull()}).select(
        "order_id", "version", *[F.col(f"_state.{name}").alias(name) for name in STATE], "valid_from", "valid_to", "is_current"
    )


def states_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The state of every parcel as it was known at a moment; parcels not known yet are absent."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


SHIPMENT_STATUS_HISTORY_SQL = """
WITH events AS (
  SELECT order_id, NULL::TIMESTAMP AS valid_from, carrier, ship_to_city, delivery_status, delivered_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY delivered_at DESC NULLS LAST, carrier, delivery_status, ship_to_city) AS rn
    FROM shipments) WHERE rn = 1
  UNION ALL
  SELECT order_id, updated_at, carrier, ship_to_city, delivery_status, delivered_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC) AS rn
    FROM shipment_updates) WHERE rn = 1
), compared AS (
  SELECT *, row_number() OVER w = 1 OR carrier IS DISTINCT FROM lag(carrier) OVER w
            OR ship_to_city IS DISTINCT FROM lag(ship_to_city) OVER w
            OR delivery_status IS DISTINCT FROM lag(delivery_status) OVER w
            OR delivered_at IS DISTINCT FROM lag(delivered_at) OVER w AS changed
  FROM events WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, carrier, ship_to_city, delivery_status, delivered_at,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM compared WHERE changed WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
"""


def late_rate_revisions(shipments: DataFrame, updates: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """How each order month's late rate changed from day to day as shipment updates came in.

    Returns month, as_of, completed_orders, late_orders and late_rate, with a row
    for every day from the one before the first update to the last. A version of a
    parcel adds to the counts on the day it is recorded, and the version it
    replaces is taken off; the counts of a day are running sums of these steps.
    """
    history = shipment_status_history(shipments, updates)
    months = shop_orders.groupBy("order_id").agg(F.min(month_label("created_at")).alias("month"))
    # A day's state is the last one recorded on it, so versions replaced on the day they came are left out.
    begins, ends = F.to_date("valid_from"), F.to_date("valid_to")
    known = history.where(begins.isNull() | ends.isNull() | (begins < ends)).where(is_completed())
    late = flag(is_bucket_late())
    steps = F.array(F.struct(begins.alias("as_of"), F.lit(1).alias("completed"), late.alias("late")), F.struct(ends.alias("as_of"), F.lit(-1).alias("completed"), (-late).alias("late")))
    days = updates.agg(F.date_sub(F.min(F.to_date("updated_at")), 1).alias("first"), F.max(F.to_date("updated_at")).alias("last"))
    days = days.select(F.when(F.col("first").isNotNull(), F.sequence("first", "last")).alias("days"))
    # A version without an end takes nothing off.
    changes = known.select("order_id", F.posexplode(steps).alias("end", "step")).where("end = 0 or step.as_of is not null").select("order_id", "step.*")
    changes = changes.join(months, "order_id").groupBy("month", "as_of").agg(F.sum("completed").alias("completed"), F.sum("late").alias("late"))
    every_day = months.select("month").distinct().withColumn("_days", days.scalar()).select("month", F.explode("_days").alias("as_of"))
    every_day = every_day.withColumns({"completed": F.lit(0), "late": F.lit(0)})
    so_far = Window.partitionBy("month").orderBy(F.asc_nulls_first("as_of"))
    daily = changes.unionByName(every_day).groupBy("month", "as_of").agg(F.sum("completed").alias("completed"), F.sum("late").alias("late"))
    running = daily.select("month", "as_of", F.sum("completed").over(so_far).alias("completed_orders"), F.sum("late").over(so_far).alias("late_orders"))
    rate = F.col("late_orders") / F.nullif("completed_orders", F.lit(0))
    # What the snapshot holds counts from the first day on and has no day of its own.
    return running.where(F.col("as_of").isNotNull()).withColumn("late_rate", rate)


LATE_RATE_REVISIONS_SQL = f"""
WITH history AS ({SHIPMENT_STATUS_HISTORY_SQL}), o AS (
  SELECT order_id, strftime(min(created_at), '%Y-%m-01') AS month FROM shop_orders GROUP BY 1
), days AS (
  SELECT unnest(generate_series(min(updated_at)::DATE - 1, max(updated_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of FROM shipment_updates
), known AS (
  SELECT as_of, h.*, row_number() OVER (PARTITION BY as_of, order_id ORDER BY version DESC) AS rn
  FROM days JOIN history h ON valid_from IS NULL OR valid_from::DATE <= as_of
), counted AS (
  SELECT month, as_of, count(*) AS completed_orders, count(*) FILTER (WHERE starts_with(delivery_status, 'Late')) AS late_orders
  FROM known JOIN o ON o.order_id = known.order_id WHERE rn = 1 AND delivered_at IS NOT NULL GROUP BY ALL
)
SELECT m.month, d.as_of, coalesce(completed_orders, 0) AS completed_orders, coalesce(late_orders, 0) AS late_orders,
       late_orders / completed_orders AS late_rate
FROM (SELECT DISTINCT month FROM o) m CROSS JOIN days d LEFT JOIN counted c ON c.month = m.month AND c.as_of = d.as_of
"""


def daily_open_parcels(shop_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Parcels under way and overdue at the end of each day, per carrier.

    ``shipments`` holds the current state of the parcels; one speaks for each
    order. A parcel counts from the day of its order until the day before its
    delivery, and as overdue from the day after the promised one. Parcels that are
    lost, or delivered at an unknown time, are left out.

    Each parcel brings only the days on which a count goes up or down. These are
    summed per carrier and day, so the running totals go over a table of
    carriers times days, whatever the number of parcels.
    """
    orders = shop_orders.groupBy("order_id").agg(F.min(F.to_date("created_at")).alias("_ordered"), F.min("promised_delivery_date").alias("_promised"))
    parcels = chosen_shipments(shipments).where(is_completed() | (F.col("delivery_status") == "InTransit")).join(orders, "order_id")
    # A delivery before its order leaves nothing open, so its steps fall on one day and cancel out.
    parcels = parcels.withColumn("_delivered", F.greatest(F.to_date("delivered_at"), F.when(is_completed(), F.col("_ordered"))))
    overdue = F.greatest("_ordered", F.date_add("_promised", 1))
    is_overdue = F.col("_promised").isNotNull() & (F.col("_delivered").isNull() | (overdue < F.col("_delivered")))

    def step(day: Column, opened: int, late: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), late.alias("late"))

    steps = F.array(
        step(F.col("_ordered"), 1, F.lit(0)),
        step(F.col("_delivered"), -1, F.when(is_overdue, -1).otherwise(0)),
        step(F.when(is_overdue, overdue), 0, F.lit(1)),
    )
    changes = parcels.select("carrier", F.inline(steps)).where("day is not null").groupBy("carrier", "day").agg(F.sum("opened").alias("opened"), F.sum("late").alias("late"))
    days = shop_orders.agg(F.min(F.to_date("created_at")).alias("first"), F.max(F.to_date("created_at")).alias("last"))
    days = days.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    # Every carrier has a step on some day, so its days start from the changes and no pairs are formed.
    calendar = days.agg(F.collect_list("day").alias("_days"))
    carriers = changes.select("carrier").distinct().withColumn("_days", calendar.scalar())
    every_day = carriers.select("carrier", F.explode("_days").alias("day"))
    so_far = Window.partitionBy("carrier").orderBy("day")
    running = {f"{name}_parcels": F.sum(F.coalesce(column, F.lit(0))).over(so_far) for name, column in (("open", "opened"), ("overdue", "late"))}
    return every_day.join(changes, ["carrier", "day"], "left").withColumns(running).select("day", "carrier", "open_parcels", "overdue_parcels")


def _daily_open_parcels_sql() -> str:
    from marketlens.plans.shipment_merge import UPSERT_SHIPMENTS_SQL

    return f"""
WITH merged AS ({UPSERT_SHIPMENTS_SQL}), o AS (
  SELECT order_id, min(created_at)::DATE AS ordered, min(promised_delivery_date) AS promised FROM shop_orders GROUP BY 1
), p AS (
  SELECT carrier, delivered_at::DATE AS delivered, ordered, promised FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY delivered_at DESC NULLS LAST, carrier, delivery_status, ship_to_city) AS rn
    FROM merged) m JOIN o ON m.order_id = o.order_id
  WHERE rn = 1 AND (delivered_at IS NOT NULL OR delivery_status = 'InTransit')
), days AS (
  SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM shop_orders
)
SELECT day, c.carrier, count(p.ordered) AS open_parcels, count(p.ordered) FILTER (WHERE promised < day) AS overdue_parcels
FROM days CROSS JOIN (SELECT DISTINCT carrier FROM p) c
LEFT JOIN p ON p.carrier = c.carrier AND ordered <= day AND (delivered IS NULL OR delivered > day)
GROUP BY ALL
"""


# Counts the open parcels of every day one by one.
DAILY_OPEN_PARCELS_SQL = _daily_open_parcels_sql()
