"""Report entry points: each takes a Spark session and the folder of the marketplace tables.

These are the functions a scheduler calls. Each loads the tables it needs with
their declared schemas and returns the report as a lazy DataFrame; the caller
decides whether to show, collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import approx, delivery, facts, hygiene, models, parcels, quality, retention, revenue, slices
from marketlens.plans import paths
from marketlens.sources import load_tables
from marketlens.sources.tables import table_path
from marketlens.streaming import feeds, overdue

# An example dashboard slice: the first quarter of 2024, three buyer cities (one
# spelled with an accent), two carriers and orders not yet shipped.
EXAMPLE_SLICE = {
    "start": "2024-01-01",
    "end": "2024-03-31",
    "cities": ["Harbourside", "Saltmere", "Éstermoor"],
    "categories": None,
    "carriers": ["Parcelwing", "Boxhop", "Unshipped"],
}

# Example requests of dashboard visitors: everything, a quarter of two carriers, and one category in two cities.
EXAMPLE_REQUESTS = (
    slices.DashboardRequest("a", metric="gmv", breakdown="city"),
    slices.DashboardRequest("b", metric="delayed_order_rate", breakdown="carrier", start="2024-01-01", end="2024-03-31", carriers=("Parcelwing", "Boxhop")),
    slices.DashboardRequest("c", metric="repeat_rate", breakdown="city", cities=("Harbourside", "Éstermoor"), categories=("Electronics",)),
)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return facts.order_facts(t.shop_orders, t.order_lines, t.shoppers, t.products, t.shipments)


def order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_status_mix(load_tables(spark, tables_dir).shop_orders)


def gmv_fee_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.gmv_fee_totals(load_tables(spark, tables_dir).order_lines)


def shipments_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shipments_per_order(load_tables(spark, tables_dir).shipments)


def unshipped_orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quality.unshipped_orders_by_status(t.shop_orders, t.shipments)


def delivery_status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.delivery_status_profile(load_tables(spark, tables_dir).shipments)


def delay_definition_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quality.delay_definition_comparison(t.shipments, t.shop_orders)


def promise_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.promise_tiers(load_tables(spark, tables_dir).shop_orders)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quality.dataset_summary(t.shop_orders, t.order_lines, t.shipments)


def promise_timing_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quality.promise_timing_split(t.shipments, t.shop_orders)


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    fact_rows = facts.order_facts(t.shop_orders, t.order_lines, t.shoppers, t.products, t.shipments)
    return facts.reconcile_totals(t.shop_orders, t.order_lines, t.shoppers, t.products, fact_rows)


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene.duplicate_rows_report(load_tables(spark, tables_dir))


def orphan_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene.orphan_keys_report(load_tables(spark, tables_dir))


def nonstandard_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene.nonstandard_values_report(load_tables(spark, tables_dir))


def shipment_fanout_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene.shipment_fanout_orders(load_tables(spark, tables_dir).shipments)


def delivery_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return hygiene.delivery_time_anomalies(t.shipments, t.shop_orders)


def promise_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene.promise_rule_violations(load_tables(spark, tables_dir).shop_orders)


def city_mismatch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return hygiene.city_mismatch_orders(t.shop_orders, t.shoppers, t.shipments)


def line_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return hygiene.line_value_anomalies(t.order_lines, t.products)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return hygiene.basket_size_distribution(t.shop_orders, t.order_lines)


def promise_tier_delay_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return hygiene.promise_tier_delay_rates(t.shipments, t.shop_orders)


def monthly_gmv_city_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return revenue.monthly_gmv_city_category(t.order_lines, t.shop_orders, t.shoppers, t.products)


def category_gmv_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return revenue.category_gmv_share(t.order_lines, t.products)


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_activity(load_tables(spark, tables_dir).shop_orders)


def order_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.order_gmv(load_tables(spark, tables_dir).order_lines)


def seller_monthly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return revenue.seller_monthly_gmv(t.order_lines, t.shop_orders)


def take_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return revenue.take_rate_by_category(t.order_lines, t.products)


def monthly_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.monthly_repeat_rate(load_tables(spark, tables_dir).shop_orders)


def monthly_city_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return retention.monthly_city_scorecard(t.shop_orders, t.shoppers, t.order_lines)


def first_order_delay_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return retention.first_order_delay_repeat(t.shop_orders, t.shipments)


def repeat_by_delay_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return retention.repeat_by_delay_severity(t.shop_orders, t.shipments)


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_retention_matrix(load_tables(spark, tables_dir).shop_orders)


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return retention.customer_lifetime_summary(t.shop_orders, t.order_lines, t.shoppers)


def delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delay_by_carrier(load_tables(spark, tables_dir).shipments)


def delay_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delay_by_city(load_tables(spark, tables_dir).shipments)


def delay_city_carrier_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delay_city_carrier_matrix(load_tables(spark, tables_dir).shipments)


def seller_lane_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return delivery.seller_lane_performance(t.order_lines, t.shop_orders, t.shipments)


def seller_lane_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return delivery.seller_lane_support(t.order_lines, t.shop_orders, t.shipments)


def not_on_time_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return delivery.not_on_time_orders(t.shop_orders, t.shoppers, t.shipments)


def lane_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.lane_hotspots(load_tables(spark, tables_dir).shipments)


def lane_reassignment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.lane_reassignment_plan(load_tables(spark, tables_dir).shipments)


def late_rate_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.late_rate_change_drivers(load_tables(spark, tables_dir).shipments)


def late_rate_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return parcels.late_rate_revisions(t.shipments, t.shipment_updates, t.shop_orders)


def carrier_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.carrier_coverage(load_tables(spark, tables_dir).shipments)


def carrier_monthly_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.carrier_monthly_delay_trend(load_tables(spark, tables_dir).shipments)


def delay_days_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return delivery.delay_days_distribution(t.shipments, t.shop_orders)


def seller_lane_category_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return delivery.seller_lane_category_delay(t.order_lines, t.products, t.shop_orders, t.shipments)


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return delivery.seller_scorecard(t.order_lines, t.shipments)


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir)


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.filter_domains(_facts(spark, tables_dir))


def filter_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.filter_facts(_facts(spark, tables_dir), **EXAMPLE_SLICE)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.kpi_summary(_facts(spark, tables_dir))


def metrics_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.metrics_by_month(_facts(spark, tables_dir))


def metrics_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.metrics_by_dimension(_facts(spark, tables_dir), "city")


def metrics_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.metrics_by_dimension(_facts(spark, tables_dir), "carrier")


def delay_ranking_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.delay_ranking(_facts(spark, tables_dir), "carrier")


def delay_ranking_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.delay_ranking(_facts(spark, tables_dir), "city")


def category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.category_ranking(_facts(spark, tables_dir))


def insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insights over totals of the facts that are checkpointed once, since each insight row reads them."""
    return slices.insights_from_cells(slices.insight_cells(_facts(spark, tables_dir)).checkpoint(eager=True))


def facts_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.facts_rollup_cube(_facts(spark, tables_dir))


def stratified_order_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.stratified_sample(_facts(spark, tables_dir), by="city", k=200)


# Jobs that write: each keeps its outputs under a per-job folder of the shared work root.


def ingest_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans.ingest import ingest_raw_tables as ingest

    return ingest(spark, tables_dir, paths.job_root(spark, "ingest_raw_tables", tables_dir))


def load_marketplace_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the tables into the database ``marketplace`` and describe its columns as read back."""
    from marketlens.plans import database

    database.load_database(spark, load_tables(spark, tables_dir), paths.job_root(spark, "load_marketplace_database", tables_dir))
    return database.describe_database(spark)


def upsert_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans.shipment_merge import SHIPMENT_COLUMNS
    from marketlens.plans.shipment_merge import upsert_shipments as upsert

    t = load_tables(spark, tables_dir)
    merged = upsert(spark, t.shipments, t.shipment_updates, paths.job_root(spark, "upsert_shipments", tables_dir))
    return merged.select(*SHIPMENT_COLUMNS)


def _current_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot with the change feed merged into it."""
    from marketlens.plans.shipment_merge import SHIPMENT_COLUMNS, merge_shipment_feed

    t = load_tables(spark, tables_dir)
    return merge_shipment_feed(t.shipments, t.shipment_updates).select(*SHIPMENT_COLUMNS)


def daily_open_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcels.daily_open_parcels(load_tables(spark, tables_dir).shop_orders, _current_shipments(spark, tables_dir))


def shipment_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans.history import publish_status_history

    t = load_tables(spark, tables_dir)
    return publish_status_history(spark, t.shipments, t.shipment_updates, paths.job_root(spark, "shipment_status_history", tables_dir))


def _fact_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job publishes the facts of some tables; once one of them changes, the next run publishes elsewhere."""
    names = ("shop_orders", "order_lines", "shoppers", "products", "shipments")
    mark = paths.contents_mark(spark, [table_path(tables_dir, name) for name in names])
    return f"{paths.job_root(spark, job, tables_dir)}/{mark}"


def publish_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans import publish

    root = _fact_root(spark, "publish_order_facts", tables_dir)
    return publish.read_facts(spark, publish.publish_order_facts(spark, load_tables(spark, tables_dir), root))


def serve_dashboard_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the example requests from the published facts, which are built only where none are published yet."""
    from marketlens.plans import publish

    root = _fact_root(spark, "publish_order_facts", tables_dir)
    if publish.latest_facts(spark, root) is None:
        publish.publish_order_facts(spark, load_tables(spark, tables_dir), root)
    return slices.answer_requests(publish.latest_facts(spark, root), EXAMPLE_REQUESTS)


def trailing_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily KPI cells and report the KPIs of the last 90 days per city from them."""
    from marketlens.operators import kpi_cells
    from marketlens.plans import publish

    root = paths.job_root(spark, "trailing_kpis", tables_dir)
    return kpi_cells.trailing_kpis(spark.read.parquet(publish.publish_kpi_cells(spark, _facts(spark, tables_dir), root)))


def publish_line_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans import publish

    root = paths.job_root(spark, "publish_line_facts", tables_dir)
    return publish.read_line_facts(spark, publish.publish_line_facts(spark, load_tables(spark, tables_dir), root))


def read_fact_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans import publish

    root = _fact_root(spark, "publish_order_facts", tables_dir)
    if publish.latest_extract_path(spark, root) is None:
        publish.publish_order_facts(spark, load_tables(spark, tables_dir), root)
    return publish.read_fact_extract(spark, publish.latest_extract_path(spark, root))


def incremental_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the published facts from the change feed; they are built only where none are published yet."""
    from marketlens.plans import publish

    t = load_tables(spark, tables_dir)
    root = _fact_root(spark, "incremental_order_facts", tables_dir)
    if publish.latest_facts(spark, root) is None:
        publish.publish_order_facts(spark, t, root)
    return publish.read_facts(spark, publish.refresh_order_facts(spark, root, t.shipment_updates))


def monthly_gmv_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans.backfill import monthly_gmv_backfill as backfill

    return backfill(spark, load_tables(spark, tables_dir), paths.job_root(spark, "monthly_gmv_backfill", tables_dir))


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the published facts up to date with the extracts and report their KPIs per month."""
    from marketlens.plans import refresh

    return slices.metrics_by_month(refresh.refresh_dashboard(spark, tables_dir, paths.job_root(spark, "refresh_dashboard", tables_dir)))


def data_checks_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans import runs

    return runs.data_checks_run(spark, load_tables(spark, tables_dir), paths.job_root(spark, "data_checks_run", tables_dir))


def exploratory_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from marketlens.plans import runs

    return runs.exploratory_report_run(
        spark, load_tables(spark, tables_dir), paths.job_root(spark, "exploratory_report_run", tables_dir)
    )


def dashboard_slice_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard for the example slice, over a fact table checkpointed once for its four parts."""
    from marketlens.plans import runs

    fact_rows = _facts(spark, tables_dir).checkpoint(eager=True)
    return runs.dashboard_slice_report(fact_rows, **EXAMPLE_SLICE, breakdown="carrier")


# Streams: drained with an available-now trigger; a rerun resumes from the checkpoint.


def stream_dedupe_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.stream_dedupe_updates(spark, tables_dir, paths.job_root(spark, "stream_dedupe_updates", tables_dir))


def stream_shipment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.stream_shipment_state(spark, tables_dir, paths.job_root(spark, "stream_shipment_state", tables_dir))


def stream_hourly_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.stream_hourly_delivery_counts(
        spark, tables_dir, paths.job_root(spark, "stream_hourly_delivery_counts", tables_dir)
    )


def stream_daily_lane_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.stream_daily_lane_alerts(spark, tables_dir, paths.job_root(spark, "stream_daily_lane_alerts", tables_dir))


def stream_category_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = load_tables(spark, tables_dir).products
    return feeds.stream_category_gmv(
        spark, tables_dir, products, paths.job_root(spark, "stream_category_gmv", tables_dir)
    )


def stream_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.stream_order_intake(spark, tables_dir, paths.job_root(spark, "stream_order_intake", tables_dir))


def stream_overdue_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    shipments = load_tables(spark, tables_dir).shipments
    return overdue.stream_overdue_parcels(spark, tables_dir, shipments, paths.job_root(spark, "stream_overdue_parcels", tables_dir))


# Approximate reports.


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(load_tables(spark, tables_dir).shop_orders)


def approx_delay_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return approx.approx_delay_days_quantiles(t.shipments, t.shop_orders)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return approx.approx_order_value_quantiles(t.order_lines, t.shop_orders)


def approx_heavy_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_sellers(load_tables(spark, tables_dir).order_lines)


# Models and forecasts.


def late_delivery_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    fact_rows = facts.order_facts(t.shop_orders, t.order_lines, t.shoppers, t.products, t.shipments)
    return models.late_delivery_model(fact_rows, t.shop_orders, t.order_lines, t.shipments)


def repeat_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return models.repeat_propensity_model(t.shop_orders, t.shipments, t.order_lines, t.shoppers)


def monthly_gmv_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_gmv_forecast(_facts(spark, tables_dir))


# Further reports in the same domain.


def first_delay_effect_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return retention.first_delay_effect_adjusted(t.shop_orders, t.shipments, t.order_lines, t.shoppers, t.products)


def time_to_second_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return retention.time_to_second_order(t.shop_orders, t.shipments)


def delivery_lead_time_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return delivery.delivery_lead_time_by_lane(t.shipments, t.shop_orders)


def cancellation_rate_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return revenue.cancellation_rate_by_city_month(t.shop_orders, t.shoppers, t.order_lines)


def repeat_by_first_order_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return retention.repeat_by_first_order_city(t.shop_orders, t.shipments, t.shoppers)


def delivery_lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return approx.delivery_lead_time_quantiles(t.shipments, t.shop_orders)


def seller_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return revenue.seller_category_mix(t.order_lines, t.products)
