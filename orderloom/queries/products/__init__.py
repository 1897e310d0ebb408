"""Product analytics queries: rankings, demand, affinity, discounts and recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import affinity, demand, discounts, journeys, recommendations
from orderloom.operators import trends
from orderloom.queries.inputs import read_orders


def weekly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best sellers per category and week, with their previous week's rank."""
    return trends.weekly_category_leaders(read_orders(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least three buyers in common."""
    return affinity.product_affinity(read_orders(spark, data_dir))


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of customers' consecutive purchases."""
    return journeys.compute_product_pagerank(read_orders(spark, data_dir))


def product_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's smoothed demand and forecast units for next week."""
    return demand.demand_smoothing(read_orders(spark, data_dir))


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model quantity as a function of discount per category and find the optimal discount."""
    return discounts.discount_response(read_orders(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend five unpurchased products per customer and flag those purchased later."""
    return recommendations.recommend_products(read_orders(spark, data_dir), as_of)
