"""Forecast daily revenue per category.

Daily revenue is modelled as the category's level multiplied by shop-wide weekday seasonality and
growth. Promotions, outages and demand spikes are common, so all three components use robust,
quantile-based estimates instead of means. Prediction intervals come from the distribution of each
category's daily revenue around its level.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from orderloom.functions.money import to_scaled_decimal, sum_scaled_decimals
from orderloom.session import materialize

# The full history is used, with exponentially decaying weights. These are the half-lives in weeks
# for a category's level and prediction interval, and for shop-wide seasonality and growth.
LEVEL_HALF_LIFE = 4
SEASONALITY_HALF_LIFE = 16

# F.percentile requires integer frequencies, so recency weights (at most 1) are scaled by this.
_WEIGHT_SCALE = 2**40

# Number of subsequent weeks each week is compared with when estimating growth.
_COMPARED_WEEKS = 26

# Damp the projected growth, since seasonality can look like a trend over a few months.
_GROWTH_DAMPING = 0.5


def revenue_forecast(
    orders: DataFrame, start: date, days: int = 14, coverage: float = 0.8
) -> DataFrame:
    """Forecast revenue for ``days`` days from ``start``, training only on earlier orders.

    Each row also includes the actual revenue and a seasonal naive baseline: revenue on the same
    weekday in the last week before ``start``.
    """
    # Decimal sums do not depend on row order, which keeps results deterministic.
    daily_sums = materialize(
        orders.dropna(subset="category")
        .withColumns(to_scaled_decimal(col("total_amount")))
        .groupBy("category", to_date("order_timestamp").alias("day"), "unit")
        .agg(F.sum("units").alias("units"))
    )
    day, is_past = col("day"), col("day") < start
    daily_revenue = daily_sums.groupBy("category", day).agg(
        sum_scaled_decimals().alias("revenue")
    )
    calendar = (
        daily_sums.filter(is_past)
        .groupBy("category")
        .agg(
            explode(sequence(F.min(day), lit(start + timedelta(days - 1)))).alias("day")
        )
        .join(daily_revenue, ["category", "day"], "left")
        .fillna({"revenue": 0.0})
        .withColumn(
            "factor", _seasonal_growth_factor(daily_sums.filter(is_past), start)
        )
    )

    tail_prob = (1 - coverage) / 2
    adjusted_revenue = when(is_past, try_divide("revenue", "factor"))
    recency_weight = F.pow(
        lit(2), least(datediff(day, lit(start)), lit(0)) / 7 / LEVEL_HALF_LIFE
    )
    frequency = greatest(ceil(recency_weight * _WEIGHT_SCALE), lit(1))
    quantiles = percentile(
        adjusted_revenue, [tail_prob, 0.25, 0.5, 0.75, 1 - tail_prob], frequency
    )
    lower_bound, lower_quartile, median, upper_quartile, upper_bound = (
        zeroifnull(col("spread")[i]) * col("factor") for i in range(5)
    )
    trimean = (lower_quartile + 2 * median + upper_quartile) / 4
    last_week_revenue = when(
        is_past & (day >= start - timedelta(weeks=1)), col("revenue")
    )
    weekday_window = Window.partitionBy("category", F.weekday(day))
    return (
        calendar.withColumn("spread", quantiles.over(Window.partitionBy("category")))
        .withColumn(
            "baseline_revenue",
            zeroifnull(F.max(last_week_revenue).over(weekday_window)),
        )
        .filter(~is_past)
        .select(
            "category",
            day.alias("forecast_day"),
            col("revenue").alias("actual_revenue"),
            "baseline_revenue",
            trimean.alias("forecast_revenue"),
            least(lower_bound, trimean).alias("lower_bound"),
            greatest(upper_bound, trimean).alias("upper_bound"),
        )
    )


def _seasonal_growth_factor(history: DataFrame, start: date) -> Column:
    """Estimate the combined weekday seasonality and growth factor from shop-wide daily totals.

    Both factors are shrunk towards 1, more strongly when there are fewer weeks of history.
    """
    day_offset = datediff("day", lit(start))
    unit_sums = history.groupBy(day_offset.alias("offset"), "unit").agg(
        F.sum("units").alias("units")
    )
    daily_totals = unit_sums.groupBy("offset").agg(sum_scaled_decimals()).collect()
    if not daily_totals:
        return lit(1.0)
    offsets, revenue = map(np.array, zip(*daily_totals, strict=True))
    weeks, week_indices = np.unique(offsets // 7, return_inverse=True)
    log_revenue = np.full((len(weeks), 7), np.nan)
    log_revenue[week_indices, offsets % 7] = np.log(revenue.clip(1e-300, 1e300))
    completeness = np.isfinite(log_revenue).mean(axis=1)
    weights = completeness**2 * 0.5 ** ((weeks[-1] - weeks) / SEASONALITY_HALF_LIFE)
    shrinkage_factor = weights.sum() ** 2 / (weights.sum() ** 2 + 4)

    residuals = log_revenue - np.nanmean(log_revenue, axis=1, keepdims=True)
    seasonality = shrinkage_factor * np.array(
        [_weighted_median(weekday, weights) for weekday in residuals.T]
    )
    levels = np.nanmedian(log_revenue - seasonality, axis=1)
    # The median pairwise slope (Theil, 1950) is robust to outlier weeks.
    earlier, lag = np.mgrid[: len(weeks), 1 : _COMPARED_WEEKS + 1].reshape(2, -1)
    earlier, later = np.stack([earlier, earlier + lag])[:, earlier + lag < len(weeks)]
    slopes = (levels[later] - levels[earlier]) / (weeks[later] - weeks[earlier])
    slope = shrinkage_factor * np.tanh(
        _weighted_median(slopes, weights[earlier] * weights[later])
    )
    growth = day_offset * float(_GROWTH_DAMPING * slope / 7)
    return exp(get(lit(seasonality.tolist()), pmod(day_offset, lit(7))) + growth)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median of finite values with positive weight, or 0 if there are none."""
    is_valid = np.isfinite(values) & (weights > 0)
    if not is_valid.any():
        return 0.0
    return np.quantile(
        values[is_valid], 0.5, weights=weights[is_valid], method="inverted_cdf"
    )
