"""Tables backing the six dashboard charts: incremental aggregates and filterable orders."""

import uuid
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lpad

from orderloom.functions.money import (
    to_scaled_decimal,
    revenue_desc,
    sum_scaled_decimals,
)
from orderloom.operators.charts import age_bin, filter_orders
from orderloom.operators.enrich import DAY_COLUMNS, enrich_orders
from orderloom.operators.quality import current_orders
from orderloom.session import cached
from orderloom.sources.journal import SIGN, OrderJournal
from orderloom.sources.versioned import VersionedTable


def _labels() -> dict[str, Column]:
    """Map each chart to the label expression that groups its enriched orders."""
    return {
        "segment": col("customer_segment"),
        "heatmap": concat_ws("-", "order_weekday", lpad("order_hour", 2, "0")),
        "payment": col("payment_method"),
        "age": age_bin(col("whole_age").try_cast("decimal(37,0)")).cast("string"),
        "discount": col("discount_percentage").cast("string"),
        "product": col("product_name"),
    }


def _limit_to_top_products(totals: DataFrame, top_products: int) -> DataFrame:
    is_product = col("chart") == "product"
    products = totals.filter(is_product & col("label").isNotNull())
    top_sellers = products.orderBy(revenue_desc("revenue"), "label").limit(top_products)
    return totals.filter(~is_product).union(top_sellers)


class Dashboard:
    """Incrementally maintained order counts and revenue per chart and label.

    A refresh adds new order versions and retracts those they supersede. The charts are partitions
    of one versioned table, so readers see all of them update atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = OrderJournal(spark, f"{folder}/journal")
        self._charts = VersionedTable(spark, f"{folder}/charts", ["chart"])

    def refresh(self, events: DataFrame) -> None:
        """Apply order events. Events already processed by an earlier refresh have no effect."""
        self._catch_up()
        labelled = enrich_orders(current_orders(events)).select(
            "order_id",
            "sequence_number",
            "order_timestamp",
            "total_amount",
            *[label.alias(chart) for chart, label in _labels().items()],
        )
        with cached(labelled):
            self._journal.record(labelled, uuid.uuid4().hex)
        self._catch_up()

    def charts(self, top_products: int = 10) -> DataFrame:
        """Return chart totals, limiting the product chart to the top named products by revenue."""
        grouped = self._charts.read().groupBy("chart", "label")
        agg_exprs = [
            F.sum("order_count").alias("order_count"),
            sum_scaled_decimals().alias("revenue"),
        ]
        return _limit_to_top_products(grouped.agg(*agg_exprs), top_products)

    def _catch_up(self) -> None:
        """Apply the journal's latest changes if still pending, e.g. after a failed refresh."""
        if self._charts.mark == self._journal.mark:
            return
        metrics = (
            self._journal.last_changes()
            .withColumn("order_count", col(SIGN).cast("long"))
            .withColumns(to_scaled_decimal(col("total_amount") * col(SIGN)))
            .unpivot(
                ["order_count", "unit", "units"], list(_labels()), "chart", "label"
            )
        )
        if self._charts.exists:
            metrics = metrics.unionByName(self._charts.read())
        totals = metrics.groupBy("chart", "label", "unit").agg(
            F.sum("order_count").alias("order_count"), F.sum("units").alias("units")
        )
        self._charts.replace(totals.filter(col("order_count") > 0), self._journal.mark)


class ChartOrders:
    """All orders with their chart labels, partitioned by date, for filtered chart queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, DAY_COLUMNS)

    def store(self, events: DataFrame) -> None:
        """Overwrite the table with the current orders from ``events``."""
        filter_cols = [*DAY_COLUMNS, "order_timestamp", "customer_segment", "category"]
        labels = [label.alias(chart) for chart, label in _labels().items()]
        orders = enrich_orders(current_orders(events))
        self._table.replace(orders.select(*filter_cols, "total_amount", *labels))

    def charts(
        self,
        segments: Collection[str] | None = None,
        start: date | datetime | None = None,
        end: date | datetime | None = None,
        categories: Collection[str] | None = None,
        top_products: int = 10,
    ) -> DataFrame:
        """Return chart totals after ``filter_orders``. A date range enables partition pruning."""
        totals = (
            filter_orders(self._table.read(), segments, start, end, categories)
            .unpivot(["total_amount"], list(_labels()), "chart", "label")
            .groupBy("chart", "label")
            .agg(
                count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
            )
        )
        return _limit_to_top_products(totals, top_products)
