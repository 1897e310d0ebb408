"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    datediff,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
)

from orderloom.session import materialize

# Smoothing added to customer tenure, so a new customer's single order does not inflate their rate.
_PRIOR_DAYS = 14

# Round coefficients so that results do not depend on gradient summation order.
_DECIMALS = 4


def repeat_purchase(
    orders: DataFrame, as_of: date, horizon_days: int = 28
) -> DataFrame:
    """Predict each existing customer's probability of ordering in the horizon from ``as_of``.

    The logistic regression is trained with a cutoff one horizon earlier, so no data on or after
    ``as_of`` leaks into the prediction. ``did_return`` holds the actual outcome.
    """
    customers = materialize(
        orders.groupBy("customer_id")
        .agg(
            _history_and_label(as_of - timedelta(horizon_days), horizon_days).alias(
                "earlier"
            ),
            _history_and_label(as_of, horizon_days).alias("now"),
        )
        .filter(col("now.past_orders") > 0)
    )
    log_odds = _fit_log_odds(
        customers.select("earlier.*").filter(col("past_orders") > 0)
    )
    return customers.select("customer_id", "now.*").select(
        "customer_id",
        "past_orders",
        "days_since_last",
        "did_return",
        (1 / (1 + exp(-log_odds))).alias("return_probability"),
    )


def _history_and_label(cutoff_date: date, horizon_days: int) -> Column:
    """Aggregate order history before ``cutoff_date`` and flag any order in the next horizon."""
    days_ago = datediff(lit(cutoff_date), "order_timestamp")
    past_order_age = when(days_ago > 0, days_ago)
    return struct(
        count(past_order_age).alias("past_orders"),
        F.min(past_order_age).alias("days_since_last"),
        F.max(past_order_age).alias("days_since_first"),
        bool_or(days_ago.between(1 - horizon_days, 0)).alias("did_return"),
    )


def _features() -> list[Column]:
    """Return log-scaled order count, daily order rate and expected orders since the last one."""
    rate = col("past_orders") / (col("days_since_first") + _PRIOR_DAYS)
    return [log("past_orders"), log(rate), log1p(rate * col("days_since_last"))]


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log-odds column. Duplicate examples become one weighted row."""
    weighted = materialize(
        examples.groupBy(examples.columns).agg(count("*").alias("weight"))
    )
    class_counts = dict(weighted.groupBy("did_return").sum("weight").collect())
    if len(class_counts) < 2:
        return log(
            lit((class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1))
        )

    training = weighted.select(
        array_to_vector(array(*_features())).alias("features"),
        col("did_return").cast("double").alias("label"),
        "weight",
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(training)
    terms = zip(model.coefficients.round(_DECIMALS).tolist(), _features(), strict=True)
    return sum(
        (coef * feature for coef, feature in terms), round(model.intercept, _DECIMALS)
    )
