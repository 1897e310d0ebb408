"""Sales queries: processed orders, summary tables, dashboard charts and trends."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from orderloom.functions.dates import timestamp_literal
from orderloom.models import forecast, insights
from orderloom.operators import charts, sketches, trends
from orderloom.operators.enrich import process_orders
from orderloom.operators.quality import current_orders
from orderloom.plans.batch_etl import BatchOutput
from orderloom.plans.dashboard import ChartOrders, Dashboard
from orderloom.plans.sql_export import export_sql, register_temp_views
from orderloom.queries.inputs import (
    JOB_NAME,
    RUN_TIME,
    read_enriched_orders,
    read_orders,
)
from orderloom.session import scratch_folder
from orderloom.sources.tables import read_table

_DECEMBER_FILTER = {"start": date(2024, 12, 1), "end": date(2025, 1, 1)}
_YOUNG_SEGMENTS_FILTER = {"segments": ["Gen Z", "Millennial"]}
DASHBOARD_VIEWS = {
    "december": _DECEMBER_FILTER,
    "young": _YOUNG_SEGMENTS_FILTER,
    "combined": {
        **_DECEMBER_FILTER,
        **_YOUNG_SEGMENTS_FILTER,
        "categories": ["Kitchen", "Garden"],
    },
}

# Pre-aggregate orders by customer and product so that high-volume customers do not skew the join.
PRODUCT_SALES_BY_TIER = """
    SELECT product_name, loyalty_tier,
           sum(orders) AS order_count,
           sum(revenue) AS total_revenue,
           try_divide(sum(delivery_days), sum(estimates)) AS avg_delivery_days
    FROM (
        SELECT customer_id, product_name, count(*) AS orders, sum(total_amount) AS revenue,
               sum(double(estimated_delivery_days)) AS delivery_days,
               count(estimated_delivery_days) AS estimates
        FROM processed_orders
        GROUP BY customer_id, product_name
    ) LEFT JOIN customers USING (customer_id)
    GROUP BY product_name, loyalty_tier
"""


def processed_orders(
    spark: SparkSession,
    data_dir: str,
    job_name: str = JOB_NAME,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Write the processed orders as date-partitioned Parquet and return the table."""
    orders = current_orders(read_table(spark, data_dir, "order_events", infer=True))
    table = BatchOutput(spark, scratch_folder(spark, "processed")).processed()
    table.replace(process_orders(orders, job_name, now))
    return table.read()


def _stored_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    output = BatchOutput(spark, scratch_folder(spark, "summary"))
    output.write_summary(name, read_enriched_orders(spark, data_dir))
    return output.read_summary(name)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, customers, revenue and discounts by day."""
    return _stored_summary(spark, data_dir, "daily_summary")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, buyers and revenue rank by product and category."""
    return _stored_summary(spark, data_dir, "product_performance")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spending and browsing by generation, location and membership."""
    return _stored_summary(spark, data_dir, "customer_segments")


def payment_device_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transactions, revenue and users by payment method and device."""
    return _stored_summary(spark, data_dir, "payment_device_analysis")


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue and customers by hour of day."""
    return _stored_summary(spark, data_dir, "hourly_patterns")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generational segment's share of orders and customers."""
    return charts.segment_distribution(read_enriched_orders(spark, data_dir))


def sales_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week and hour."""
    return charts.sales_heatmap(read_enriched_orders(spark, data_dir))


def sales_heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the heatmap's revenue into a grid of day of week by hour."""
    return charts.sales_heatmap_grid(read_enriched_orders(spark, data_dir))


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of orders."""
    return charts.payment_distribution(read_orders(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and customers in five-year age buckets."""
    return charts.age_histogram(read_enriched_orders(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by discount level."""
    return charts.discount_impact(read_orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return charts.top_products(read_orders(spark, data_dir))


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, first_refresh: date = date(2024, 12, 1)
) -> DataFrame:
    """Refresh the six stored charts at ``first_refresh``, then incrementally with later events."""
    events = read_table(spark, data_dir, "order_events")
    dashboard = Dashboard(spark, scratch_folder(spark, "dashboard"))
    is_before_cutoff = col("arrived_at") < timestamp_literal(first_refresh)
    dashboard.refresh(events.filter(is_before_cutoff))
    dashboard.refresh(events.filter(~is_before_cutoff))
    return dashboard.charts()


def dashboard_filter_job(
    spark: SparkSession, data_dir: str, views: Mapping[str, Mapping] = DASHBOARD_VIEWS
) -> DataFrame:
    """Compute the six charts for each view's filters from a single stored set of orders."""
    chart_orders = ChartOrders(spark, scratch_folder(spark, "chart-orders"))
    chart_orders.store(read_table(spark, data_dir, "order_events"))
    view_dfs = [
        chart_orders.charts(**filters).select(lit(name).alias("view_name"), "*")
        for name, filters in views.items()
    ]
    return reduce(DataFrame.union, view_dfs)


def dashboard_auto_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous days, shifts, trends and top performers in all dimensions, with headlines."""
    return insights.auto_insights(read_enriched_orders(spark, data_dir))


def sales_drill_down(
    spark: SparkSession,
    data_dir: str,
    segments: Collection[str] = ("Millennial", "Gen X"),
    start: date = date(2024, 11, 25),
    end: date = date(2024, 12, 9),
    categories: Collection[str] = ("Kitchen", "Garden", "Camping"),
) -> DataFrame:
    """Aggregate daily sales for the given segments, categories and date range."""
    orders = read_enriched_orders(spark, data_dir)
    filtered_orders = charts.filter_orders(orders, segments, start, end, categories)
    order_day = to_date("order_timestamp").alias("order_day")
    return charts.aggregate_by_dimensions(
        filtered_orders, [order_day, "customer_segment", "category"]
    )


def sales_breakdown(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = (
        "customer_segment",
        "category",
        "device_type",
        "referral_source",
    ),
) -> DataFrame:
    """Aggregate sales for every combination of ``dimensions``, including all subtotals."""
    return charts.aggregate_with_subtotals(
        read_enriched_orders(spark, data_dir), dimensions
    )


def promo_referral_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and discount cost by promo code and referral source."""
    return charts.promo_referral_cost(read_orders(spark, data_dir))


def adhoc_sql_export(
    spark: SparkSession, data_dir: str, statement: str = PRODUCT_SALES_BY_TIER
) -> DataFrame:
    """Run SQL on ``processed_orders`` and ``customers``, export to CSV and read the result back."""
    register_temp_views(
        {
            "processed_orders": process_orders(
                read_orders(spark, data_dir), JOB_NAME, RUN_TIME
            ),
            "customers": read_table(spark, data_dir, "customer_store"),
        }
    )
    return export_sql(spark, statement, scratch_folder(spark, "results")).rows


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily revenue with the preceding days."""
    return trends.revenue_trend(read_orders(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a category's revenue is an outlier against its previous four weeks."""
    return trends.revenue_anomalies(read_orders(spark, data_dir))


def revenue_change_drivers(
    spark: SparkSession,
    data_dir: str,
    before: date = date(2024, 11, 1),
    after: date = date(2024, 12, 1),
) -> DataFrame:
    """Break down the revenue change between two months into its drivers."""
    return trends.revenue_change_drivers(read_orders(spark, data_dir), before, after)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 1, 18)
) -> DataFrame:
    """Return a two-week revenue forecast per category alongside the actuals."""
    return forecast.revenue_forecast(read_orders(spark, data_dir), start)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value by category and month."""
    return sketches.order_value_quantiles(read_orders(spark, data_dir))
