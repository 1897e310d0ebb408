"""Product demand forecasting with double exponential smoothing (Holt, 1957)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    min_by,
    to_date,
    unix_date,
)

from orderloom.session import materialize


def demand_smoothing(
    orders: DataFrame, alpha: float = 0.3, beta: float = 0.1
) -> DataFrame:
    """Estimate each product's daily demand level and trend, and forecast next week's units.

    The recurrence is linear, so the final state is a weighted sum of daily demand in which each
    weight depends only on the day's age. It can therefore run as a plain aggregation, without
    sorting or collecting each product's time series or filling in days with no orders.
    """
    daily_demand = materialize(
        orders.dropna(subset="product_name")
        .groupBy("product_name", unix_date(to_date("order_timestamp")).alias("day"))
        .agg(F.sum("quantity").alias("demand"))
    )
    days = [row.day for row in daily_demand.select("day").distinct().collect()]
    weights = daily_demand.sparkSession.createDataFrame(
        _smoothing_weights(days, alpha, beta)
    )

    def aggregate_component(component: str) -> Column:
        """Compute the final level or trend.

        A product's first day initialises the state, so it uses the start weight instead of the
        update weight.
        """
        update_term = col("demand") * col(f"update_{component}")
        start_term = col("demand") * col(f"start_{component}")
        return (F.sum(update_term) + min_by(start_term - update_term, "day")).alias(
            f"demand_{component}"
        )

    horizon = range(1, 8)
    forecast_units = len(horizon) * col("demand_level") + sum(horizon) * col(
        "demand_trend"
    )
    return (
        daily_demand.join(broadcast(weights), "day")
        .groupBy("product_name")
        .agg(
            (F.max("age") + 1).alias("day_count"),
            aggregate_component("level"),
            aggregate_component("trend"),
        )
        .withColumn("next_week_units", greatest(forecast_units, lit(0.0)))
    )


def _smoothing_weights(days: list[int], alpha: float, beta: float) -> pa.Table:
    """Compute how much one unit of demand on each day contributes to the final level and trend."""
    transition = np.array([[1 - alpha, 1 - alpha], [-alpha * beta, 1 - alpha * beta]])
    ages = max(days, default=0) - np.array(days, np.int32)
    decay = np.array([np.linalg.matrix_power(transition, age) for age in ages]).reshape(
        -1, 2, 2
    )
    start_weights = decay @ [1.0, 0.0]
    update_weights = decay @ [alpha, alpha * beta]
    return pa.table(
        {
            "day": pa.array(days, pa.int32()),
            "age": ages,
            "start_level": start_weights[:, 0],
            "start_trend": start_weights[:, 1],
            "update_level": update_weights[:, 0],
            "update_trend": update_weights[:, 1],
        }
    )
