"""Predictive jobs: late-delivery probability, 90-day repeat propensity and a monthly GMV forecast.

Models are Spark ML pipelines (string indexing, one-hot encoding, logistic
regression), trained and scored as distributed jobs; no data is collected to
the driver. The examples are checkpointed once to the shared checkpoint
folder before fitting: the indexers, the optimiser (which caches its own
instances) and the scoring then read stored rows instead of recomputing the
fact lineage, and a lost executor re-reads rather than recomputes. The forecast is an ordinary
least-squares trend per city computed with plain aggregates over the monthly
series.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import line_gmv
from marketlens.operators.facts import chosen_shipments
from marketlens.operators.retention import anchored_repeat_flags


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol=label, regParam=0.001, maxIter=100),
        ]
    )


def _positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def late_delivery_features(
    facts: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Fact rows with an outcome, their label and inputs known before delivery.

    Inputs: carrier, destination, the carrier-destination lane, buyer city, main
    category, promised days, fast flag, order weekday and hour, GMV and basket
    size. The delivery time and status are never inputs.
    """
    orders = shop_orders.select("order_id", "promised_delivery_date", "is_fast_delivery_eligible").distinct()
    baskets = order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    lanes = chosen_shipments(shipments).select("order_id", "ship_to_city")
    rows = (
        facts.where(F.col("has_outcome") == 1)
        .join(orders, "order_id", "left")
        .join(baskets, "order_id", "left")
        .join(lanes, "order_id", "left")
    )
    return rows.select(
        "order_id",
        F.col("is_delayed").cast("double").alias("label"),
        "carrier",
        F.coalesce("ship_to_city", F.lit("Unknown")).alias("ship_to_city"),
        F.concat_ws("|", "carrier", F.coalesce("ship_to_city", F.lit("Unknown"))).alias("lane"),
        "city",
        "category",
        F.coalesce(F.datediff("promised_delivery_date", F.to_date("created_at")).cast("string"), F.lit("none")).alias(
            "promise_days"
        ),
        F.coalesce(F.col("is_fast_delivery_eligible").cast("string"), F.lit("none")).alias("fast"),
        F.dayofweek("created_at").cast("string").alias("weekday"),
        F.dayofweek("promised_delivery_date").cast("string").alias("promise_weekday"),
        F.hour("created_at").cast("double").alias("hour"),
        F.log1p(F.greatest(F.col("gmv").cast("double"), F.lit(0.0))).alias("log_gmv"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
    )


LATE_CATEGORICAL = ["carrier", "ship_to_city", "lane", "city", "category", "promise_days", "fast", "weekday", "promise_weekday"]
LATE_NUMERIC = ["hour", "log_gmv", "lines"]


def late_delivery_model(
    facts: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, shipments: DataFrame, holdout_mod: int = 5
) -> DataFrame:
    """Train on orders whose order_id mod ``holdout_mod`` is not 0; score the rest with P(late)."""
    examples = late_delivery_features(facts, shop_orders, order_lines, shipments).checkpoint(eager=True)
    held_out = F.pmod(F.col("order_id"), F.lit(holdout_mod)) == 0
    model = _classifier(LATE_CATEGORICAL, LATE_NUMERIC, "label").fit(examples.where(~held_out))
    scored = model.transform(examples.where(held_out))
    return scored.select("order_id", _positive_probability(scored).alias("late_probability"))


def repeat_propensity_features(
    shop_orders: DataFrame, shipments: DataFrame, order_lines: DataFrame, shoppers: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """One row per anchored customer: first-delivery inputs, the 90-day repeat label and whether it is observable."""
    flags = anchored_repeat_flags(shop_orders, shipments, horizon_days)
    data_end = shop_orders.agg(F.max("created_at")).scalar()
    baskets = order_lines.groupBy("order_id").agg(F.sum(line_gmv()).alias("gmv"), F.count(F.lit(1)).alias("lines"))
    orders = shop_orders.select("order_id", "is_fast_delivery_eligible").distinct()
    carriers = chosen_shipments(shipments).select("order_id", "carrier")
    homes = shoppers.select("customer_id", "city").distinct()
    rows = (
        flags.join(baskets, flags.anchor_order_id == baskets.order_id, "left")
        .drop("order_id")
        .join(orders, flags.anchor_order_id == orders.order_id, "left")
        .drop("order_id")
        .join(carriers, flags.anchor_order_id == carriers.order_id, "left")
        .drop("order_id")
        .join(homes, "customer_id", "left")
    )
    return rows.select(
        "customer_id",
        F.col("repeated").cast("double").alias("label"),
        (F.col("anchor_at") + F.make_dt_interval(F.lit(horizon_days)) <= data_end).alias("observable"),
        "delivery_status",
        F.coalesce("carrier", F.lit("Unknown")).alias("carrier"),
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        F.coalesce(F.col("is_fast_delivery_eligible").cast("string"), F.lit("none")).alias("fast"),
        F.month("anchor_at").cast("string").alias("anchor_month"),
        F.log1p(F.greatest(F.coalesce(F.col("gmv").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_gmv"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
    )


def repeat_propensity_model(
    shop_orders: DataFrame, shipments: DataFrame, order_lines: DataFrame, shoppers: DataFrame, holdout_share: int = 5, seed: int = 7
) -> DataFrame:
    """P(another order within 90 days of the first delivery) for every anchored customer.

    Customers are split by a seeded hash (one in ``holdout_share`` held out).
    Training uses only customers whose 90-day window closes inside the data, so
    no censored label teaches the model; every customer is scored.
    """
    examples = repeat_propensity_features(shop_orders, shipments, order_lines, shoppers).checkpoint(eager=True)
    held_out = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(holdout_share)) == 0
    categorical = ["delivery_status", "carrier", "city", "fast", "anchor_month"]
    model = _classifier(categorical, ["log_gmv", "lines"], "label").fit(examples.where(~held_out & F.col("observable")))
    scored = model.transform(examples.withColumn("is_holdout", held_out))
    return scored.select(
        "customer_id",
        "delivery_status",
        F.col("label").cast("int").alias("repeated_90d"),
        "observable",
        "is_holdout",
        _positive_probability(scored).alias("repeat_probability"),
    )


def monthly_gmv_forecast(facts: DataFrame, horizon: int = 3) -> DataFrame:
    """GMV of the ``horizon`` months after the data ends, per buyer city, from a least-squares linear trend.

    Each city's series is made dense over the data's months (a month without
    orders counts as zero GMV), so every city is forecast for the same months.
    The grid is cities times months, generated per city from the global first
    and last month (scalar subqueries); the fit is a handful of per-city sums.
    Columns: city, month, gmv_forecast, months_observed, slope_per_month.
    """
    first = facts.agg(F.min("month")).scalar()
    last = facts.agg(F.max("month")).scalar()
    monthly = facts.groupBy("city", "month").agg(F.sum("gmv").cast("double").alias("y"))
    grid = facts.select("city").distinct().select(
        "city", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    series = (
        grid.join(monthly, ["city", "month"], "left")
        .select("city", F.months_between("month", first).cast("double").alias("x"), F.coalesce("y", F.lit(0.0)).alias("y"),
                F.col("y").isNotNull().alias("_observed"))
    )
    fit = series.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("_observed"), 1)).alias("months_observed"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denominator = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    target = F.add_months(last, F.col("step"))
    return ahead.select(
        "city",
        F.date_format(target, "yyyy-MM-dd").alias("month"),
        F.greatest(F.col("intercept") + F.col("slope") * F.months_between(target, first), F.lit(0.0)).alias("gmv_forecast"),
        "months_observed",
        F.col("slope").alias("slope_per_month"),
    )
