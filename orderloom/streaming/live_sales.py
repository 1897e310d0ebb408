"""Incrementally maintained sales aggregates that handle late and updated orders.

A streaming aggregate cannot retract the contribution of a superseded order version, so streaming
state only tracks each order's latest version and the weeks it has appeared in. An ``OrderJournal``
converts these into signed changes, scanning only those weeks, and the affected aggregates are
upserted.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    date_trunc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import week_start
from orderloom.operators.joins import anti_join, semi_join, lookup_join
from orderloom.operators.quality import filter_valid, parse_order_timestamp
from orderloom.session import materialize
from orderloom.sources.journal import (
    SIGN,
    WEEK,
    OrderJournal,
    active_entries,
    distinct_weeks,
)
from orderloom.sources.keyed import KeyedTable
from orderloom.streaming.runner import start_updates


class LiveAggregate(ABC):
    """Base class for a keyed table under ``folder`` that is updated from the order feed."""

    keys: tuple[str, ...]
    order_fields: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = OrderJournal(spark, f"{folder}/journal")
        self._table = KeyedTable(spark, f"{folder}/figures", self.keys)

    def start(
        self, events: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating order ``events``. The folder and checkpoint must stay paired."""
        version = struct("sequence_number", "order_timestamp", *self.order_fields)
        order_state = (
            parse_order_timestamp(filter_valid(events))
            .groupBy("order_id")
            .agg(
                max_by(version, "sequence_number").alias("latest"),
                collect_set(week_start(col("order_timestamp"))).alias("weeks"),
                count("*").alias("copies"),
            )
        )
        return start_updates(order_state, self._apply, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self._table.read()

    def _apply(self, order_state: DataFrame, name: str) -> None:
        repeated_orders = order_state.filter(col("copies") > 1)
        known_weeks = repeated_orders.select("order_id", explode("weeks").alias(WEEK))
        changes = self._journal.record(
            order_state.select("order_id", "latest.*"), name, known_weeks
        )
        if not self._table.has_applied(name):
            self._update(changes, name)

    @abstractmethod
    def _update(self, changes: DataFrame, name: str) -> None:
        """Upsert the aggregates affected by the journal's latest ``changes``."""


class HourlySales(LiveAggregate):
    """Order count, exact distinct customer count and revenue per hour and category."""

    keys = ("hour_start", "category")
    order_fields = ("category", "customer_id", "total_amount")

    def _update(self, changes: DataFrame, name: str) -> None:
        hour = date_trunc("hour", "order_timestamp")
        affected_keys = (
            changes.withColumn("hour_start", hour).select(*self.keys).distinct()
        )
        # Distinct counts cannot be updated incrementally, so recompute the affected hours.
        entries = self._journal.entries(distinct_weeks(changes)).withColumn(
            "hour_start", hour
        )
        first, last = changes.agg(
            F.min(unix_seconds(hour)), F.max(unix_seconds(hour))
        ).first()
        start, end = (timestamp_seconds(lit(bound or 0)) for bound in (first, last))
        in_range = col("order_timestamp").between(start, end + expr("INTERVAL 1 HOUR"))
        aggregates = (
            active_entries(semi_join(entries.filter(in_range), affected_keys))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("order_count"),
                count_distinct("customer_id").alias("unique_customers"),
                F.sum("total_amount").alias("total_revenue"),
            )
        )
        self._table.upsert(aggregates, name, deleted=affected_keys)


class CustomerTotals(LiveAggregate):
    """Each customer's purchase count, spend, and first and last purchase.

    Each customer row stores these metrics per week. New purchases are added incrementally. A week
    with a retraction is recomputed from its journal entries, so nothing is ever subtracted.
    """

    keys = ("customer_id",)
    order_fields = ("customer_id", "total_amount")

    def read(self) -> DataFrame:
        def sum_over_weeks(name: str, dtype: str) -> Column:
            return aggregate(
                f"weeks.{name}", lit(0).cast(dtype), lambda acc, x: acc + x
            )

        last_purchase = array_max("weeks.last")
        return self._table.read().select(
            "customer_id",
            sum_over_weeks("purchases", "long").alias("total_purchases"),
            sum_over_weeks("spent", "double").alias("total_spent"),
            array_min("weeks.first").order_timestamp.alias("first_purchase_at"),
            last_purchase.order_timestamp.alias("last_purchase_at"),
            last_purchase.order_id.alias("last_order_id"),
        )

    def _update(self, changes: DataFrame, name: str) -> None:
        stale_keys = (
            changes.filter(col(SIGN) < 0).select("customer_id", WEEK).distinct()
        )
        metrics = _to_customer_metrics(changes)
        if self._table.exists:
            stored = self._table.read(changes.select("customer_id"))
            metrics = metrics.unionByName(stored.select("customer_id", inline("weeks")))
        weekly = _aggregate_by_week(metrics)
        if weeks := distinct_weeks(stale_keys):
            entries = lookup_join(
                self._journal.entries(weeks),
                stale_keys,
                stale_keys.columns,
                "semi",
                col("order_id"),
            )
            weekly = anti_join(weekly, stale_keys).union(
                _aggregate_by_week(_to_customer_metrics(active_entries(entries)))
            )
        week = struct(weekly.drop("customer_id").columns)
        totals = weekly.groupBy("customer_id").agg(
            sort_array(collect_list(week)).alias("weeks")
        )
        self._table.upsert(totals, name, deleted=stale_keys)


def _to_customer_metrics(entries: DataFrame) -> DataFrame:
    purchase = struct("order_timestamp", "order_id")
    metrics = [lit(1), "total_amount", purchase, purchase]
    metric_names = ["purchases", "spent", "first", "last"]
    return entries.select("customer_id", WEEK, *metrics).toDF(
        "customer_id", WEEK, *metric_names
    )


def _aggregate_by_week(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("customer_id", WEEK).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("spent").alias("spent"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
