"""Estimate how order quantity responds to discounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    element_at,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
)

DISCOUNT_LEVELS = (0, 5, 10, 15, 20, 25)


def discount_response(
    orders: DataFrame, levels: Sequence[int] = DISCOUNT_LEVELS, min_orders: int = 30
) -> DataFrame:
    """Regress quantity on discount per category and select the revenue-maximising discount level.

    Uses ordinary least squares. Categories with fewer than ``min_orders`` orders, or with a
    constant quantity or discount, are excluded.
    """
    quantity = col("quantity")
    discount = col("discount_percentage")
    both_vary = (F.min(quantity) < F.max(quantity)) & (
        F.min(discount) < F.max(discount)
    )
    regressions = (
        orders.dropna(subset=["category", "discount_percentage"])
        .groupBy("category")
        .agg(
            count("*").alias("order_count"),
            regr_intercept(quantity, discount).alias("intercept"),
            regr_slope(quantity, discount).alias("slope"),
            regr_r2(quantity, discount).alias("r_squared"),
            both_vary.alias("both_vary"),
        )
        .filter(col("both_vary") & (col("order_count") >= min_orders))
        .drop("both_vary")
    )
    levels = sorted(levels)
    relative_revenues = array(
        *[
            (col("intercept") + col("slope") * level) * (1 - level / 100)
            for level in levels
        ]
    )
    best_position = array_position(
        relative_revenues, array_max(relative_revenues)
    ).cast("int")
    return regressions.withColumn(
        "best_discount", element_at(lit(levels), best_position)
    )
