"""Customer analytics: profile history, loyalty tiers, cohort retention and RFM scores.

The guest account is a hot key that can hold a third of all rows, so nothing here sorts a customer's
rows in a plain window. Rows are pre-aggregated per customer or processed with ``scan_by_key``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    datediff,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from orderloom.functions.dates import month_start, week_start
from orderloom.functions.money import money_as_decimal
from orderloom.operators.charts import aggregate_by_dimensions
from orderloom.operators.keyed import has_key
from orderloom.operators.ordered import (
    first_after,
    last_before,
    scan_by_key,
    sum_before,
)
from orderloom.session import materialize

TRACKED_FIELDS = ("age", "location", "loyalty_tier")


def _profile_states(store: DataFrame, writes: DataFrame, *fields: str) -> DataFrame:
    """Union deduplicated writes with stored profiles, whose null write ID and time sort first."""
    deduplicated = writes.select(
        "customer_id", "write_id", "written_at", *fields
    ).distinct()
    return deduplicated.unionByName(
        store.select("customer_id", *fields), allowMissingColumns=True
    )


def profile_history(store: DataFrame, writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's ``TRACKED_FIELDS``."""
    states = _profile_states(
        store, writes.filter(has_key("customer_id")), *TRACKED_FIELDS
    )
    values = struct(*TRACKED_FIELDS)
    with_previous = scan_by_key(
        states, ["customer_id"], ["write_id"], previous=last_before(values)
    )
    versions = scan_by_key(
        with_previous.filter(~values.eqNullSafe(col("previous"))).drop("previous"),
        ["customer_id"],
        ["write_id"],
        earlier=sum_before(lit(1)),
        valid_to=first_after(col("written_at")),
    )
    return versions.select(
        "customer_id",
        (col("earlier") + 1).alias("version_no"),
        *TRACKED_FIELDS,
        col("written_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def loyalty_tier_revenue(
    orders: DataFrame, store: DataFrame, writes: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the customer's loyalty tier at order time.

    This as-of join unions profiles and orders into one timeline per customer and forward-fills the
    latest profile, which avoids a many-to-many join between orders and profile writes.
    """
    profiles = _profile_states(store, writes, "loyalty_tier").select(
        "customer_id",
        col("written_at").alias("at"),
        lit(False).alias("is_order"),
        col("write_id").alias("serial"),
        struct("loyalty_tier").alias("profile"),
    )
    purchases = orders.select(
        "customer_id",
        col("order_timestamp").alias("at"),
        lit(True).alias("is_order"),
        col("sequence_number").alias("serial"),
        "total_amount",
    )
    timeline = scan_by_key(
        profiles.unionByName(purchases, allowMissingColumns=True),
        ["customer_id"],
        ["at", "is_order", "serial"],
        held=last_before(col("profile")),
    )
    return aggregate_by_dimensions(
        timeline.filter("is_order"),
        [
            month_start(col("at")).alias("order_month"),
            col("held").isNotNull().alias("has_profile"),
            col("held.loyalty_tier").alias("loyalty_tier"),
        ],
        ["order_count", "unique_customers", "total_revenue"],
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts defined by first order week."""
    activity = (
        orders.groupBy("customer_id", week_start(col("order_timestamp")).alias("week"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .withColumn("weeks_since", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_since")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # The whole cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def customer_value_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Assign each customer recency, frequency and monetary (RFM) scores by percentile rank.

    Exact score thresholds are computed from value frequencies and then applied as literals, which
    avoids a global sort of the customers.
    """
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.max(to_date("order_timestamp")).alias("last_day"),
            count("*").alias("order_count"),
            money_as_decimal(F.sum(money_as_decimal(col("total_amount")))).alias(
                "total_spent"
            ),
        )
    )
    measures = {
        "recency_score": unix_date("last_day").cast("long"),
        "frequency_score": col("order_count"),
        "spend_score": (col("total_spent") * 100).cast("long"),
    }
    customer_count, last_order_date = customers.agg(
        count("*"), F.max("last_day")
    ).first()
    cutoffs = _score_thresholds(
        customers, measures, num_buckets, customer_count
    ).collect()

    def compute_score(name: str) -> Column:
        scores = [
            when(measures[name] >= r.floor, r.grade)
            for r in cutoffs
            if r.measure == name
        ]
        return array_max(array(lit(1), *scores)).alias(name)

    return customers.select(
        "customer_id",
        datediff(lit(last_order_date), "last_day").alias("recency_days"),
        "order_count",
        "total_spent",
        *map(compute_score, measures),
    )


def _score_thresholds(
    customers: DataFrame,
    measures: dict[str, Column],
    num_buckets: int,
    customer_count: int,
) -> DataFrame:
    """Return the minimum value for each score, with at most ``num_buckets`` rows per measure."""
    counts = (
        customers.select([measure.alias(name) for name, measure in measures.items()])
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = scan_by_key(counts, ["measure"], ["value"], worse=sum_before(col("count")))
    score = call_function("div", col("worse") * num_buckets, lit(customer_count)) + 1
    return ranked.groupBy("measure", score.alias("grade")).agg(
        F.min("value").alias("floor")
    )
