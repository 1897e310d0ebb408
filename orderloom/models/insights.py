"""Detect significant patterns in sales and generate dashboard headlines for them.

Orders are aggregated once by day and dimension value, and every detector runs on those aggregates.
Each finding compares an ``observed`` value with an ``expected`` one. Its ``score`` is the
difference in standard errors, so findings of different kinds can be ranked together.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    date_add,
    date_format,
    datediff,
    desc,
    exp,
    explode,
    format_string,
    greatest,
    lead,
    lit,
    log,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    regr_syy,
    replace,
    row_number,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from orderloom.functions.dates import month_start, week_start
from orderloom.session import materialize

# All string and boolean columns are treated as dimensions, except these identifiers.
_IDENTIFIERS = ("order_id", "customer_id", "order_date", "sequence_number")
_NUMERIC_DIMENSIONS = ("discount_percentage", "quantity", "estimated_delivery_days")

_SHOP = "shop"
_SLICE_COLUMNS = ["dimension", "dimension_value"]
_PERIOD_COLUMNS = ["grain", "period_start"]
# Additive measures: order count and the sums of amount, amount^2, log(amount) and log(amount)^2.
_SUM_COLUMNS = ["orders", "revenue", "squares", "logs", "log_squares"]

# Converts a median absolute deviation to a standard deviation, assuming normally distributed data.
_MAD_TO_STDDEV = 1.4826
_MIN_WEEKS = 4
# Gaps of up to this many days without orders are scored per day; longer gaps as a single outage.
_SHORT_GAP_DAYS = 28
# Minimum number of nearby normal-volume days that distinguishes real activity from misdated orders.
_REGULAR_DAYS = 3


def auto_insights(
    orders: DataFrame,
    dimensions: Sequence[str] | None = None,
    min_score: float = 4.0,
    min_change: float = 0.1,
) -> DataFrame:
    """Detect daily anomalies, share and order value shifts, trends and leaders in enriched orders.

    ``dimensions`` defaults to all categorical columns. The default ``min_score`` is strict because
    thousands of comparisons are made. With enough orders any difference is statistically
    significant, so a finding must also deviate by at least ``min_change``, as a fraction of the
    expected value.
    """
    dimensions = dimensions or [
        name
        for name, dtype in orders.dtypes
        if name in _NUMERIC_DIMENSIONS
        or dtype in ("string", "boolean")
        and name not in _IDENTIFIERS
    ]
    amount = col("total_amount")
    daily_stats = materialize(
        orders.select(
            to_date("order_timestamp").alias("day"),
            amount,
            log(amount).alias("log"),
            lit("all").alias(_SHOP),
            *[col(name).cast("string") for name in dimensions],
        )
        .unpivot(["day", "total_amount", "log"], [_SHOP, *dimensions], *_SLICE_COLUMNS)
        .dropna(subset="dimension_value")
        .groupBy("day", *_SLICE_COLUMNS)
        .agg(
            F.count("*"),
            F.sum(amount),
            F.sum(amount**2),
            F.sum("log"),
            F.sum(col("log") ** 2),
        )
        .toDF("day", *_SLICE_COLUMNS, *_SUM_COLUMNS)
    )
    shop_totals = materialize(_daily_shop_totals(daily_stats))
    period_stats = materialize(_periods(daily_stats))
    findings = [
        _detect_order_count_anomalies(shop_totals),
        _detect_revenue_anomalies(shop_totals),
        _detect_outages(daily_stats, shop_totals),
        _detect_leaders(daily_stats),
    ]
    findings += [
        _detect_share_shifts(period_stats),
        _detect_order_value_shifts(period_stats),
        _detect_trends(period_stats),
    ]
    abs_diff = F.abs(col("observed") - col("expected"))
    significant_findings = reduce(DataFrame.union, findings).filter(
        col("score").between(min_score, 1e308)
    )
    return significant_findings.filter(abs_diff >= min_change * col("expected"))


def _build_findings(
    df: DataFrame,
    kind: str,
    observed: Column,
    expected: Column,
    score: Column,
    headline: Column,
) -> DataFrame:
    return df.select(
        lit(kind).alias("kind"),
        *_SLICE_COLUMNS,
        *_PERIOD_COLUMNS,
        observed.cast("double").alias("observed"),
        expected.cast("double").alias("expected"),
        F.abs(score).alias("score"),
        "revenue",
        headline.alias("headline"),
    )


def _headline_subject() -> Column:
    dimension = replace(col("dimension"), lit("_"), lit(" "))
    label = format_string("%s (%s)", "dimension_value", dimension)
    return when(col("dimension") == _SHOP, "The shop").otherwise(label)


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _date_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_COLUMNS).orderBy(unix_date("day"))


def _gap_days() -> Column:
    """Count the days without orders between each day and the next day with orders."""
    return datediff(lead("day").over(_date_window()), "day") - 1


def _daily_shop_totals(daily_stats: DataFrame) -> DataFrame:
    """Return shop-wide daily totals with short gaps zero-filled, for weekdays with enough data."""
    day = col("day")
    active_days = daily_stats.filter(col("dimension") == _SHOP)
    fill_until = date_add(
        day, when(_gap_days() <= _SHORT_GAP_DAYS, _gap_days()).otherwise(0)
    )
    return (
        active_days.withColumn("until", fill_until)
        .select(*_SLICE_COLUMNS, explode(sequence(day, "until")).alias("day"))
        .join(active_days, [*_SLICE_COLUMNS, "day"], "left")
        .fillna(0)
        .withColumn("peers", count_if(col("orders") > 0).over(_weekday_window()))
        .filter(col("peers") >= _MIN_WEEKS)
        .withColumns({"grain": lit("day"), "period_start": day})
    )


def _weekday_window() -> WindowSpec:
    return Window.partitionBy(F.weekday("day"))


def _add_weekday_baseline(
    shop_totals: DataFrame, measure: str, variance_col: str
) -> DataFrame:
    """Add the weekday median (``usual``), robust stddev (``deviation``) and z-score (``distance``).

    ``variance_col`` names the column holding the variance expected from random order arrivals
    alone, which sets a lower bound on the deviation.
    """
    residual = col(measure) - col("usual")
    scaled_mad = median(F.abs(residual)).over(_weekday_window()) * _MAD_TO_STDDEV
    stddev = greatest(scaled_mad, sqrt(median(variance_col).over(_weekday_window())))
    with_baseline = shop_totals.withColumn(
        "usual", median(measure).over(_weekday_window())
    )
    return with_baseline.withColumns(
        {"deviation": stddev, "distance": try_divide(residual, stddev)}
    )


def _build_daily_findings(scored_days: DataFrame, kind: str, measure: str) -> DataFrame:
    observed = col(measure).cast("double")
    baseline = col("usual")
    headline = format_string(
        f"{measure.capitalize()} %s to %.0f on %s, against a usual %.0f for a %s.",
        when(observed > baseline, "jumped").otherwise("fell"),
        observed,
        col("day").cast("string"),
        baseline,
        date_format("day", "EEEE"),
    )
    return _build_findings(
        scored_days, kind, observed, baseline, col("distance"), headline
    )


def _detect_order_count_anomalies(shop_totals: DataFrame) -> DataFrame:
    """Score each day's order count against its weekday baseline."""
    return _build_daily_findings(
        _add_weekday_baseline(shop_totals, "orders", "orders"), "unusual_day", "orders"
    )


def _detect_revenue_anomalies(shop_totals: DataFrame) -> DataFrame:
    """Score each day's revenue against its weekday baseline, regardless of order count."""
    return _build_daily_findings(
        _add_weekday_baseline(shop_totals, "revenue", "squares"),
        "unusual_revenue",
        "revenue",
    )


def _detect_outages(daily_stats: DataFrame, shop_totals: DataFrame) -> DataFrame:
    """Score long gaps between periods of regular activity against their summed daily baselines."""
    day, weekday = col("day"), F.weekday("day")
    weekday_baselines = broadcast(
        _add_weekday_baseline(shop_totals, "orders", "orders")
        .select(weekday.alias("weekday"), "usual", "deviation")
        .distinct()
    )
    has_normal_volume = col("orders") >= col("usual") / 2
    nearby_normal_days = count_if(has_normal_volume).over(
        _date_window().rangeBetween(-_SHORT_GAP_DAYS, _SHORT_GAP_DAYS)
    )
    slice_window = Window.partitionBy(*_SLICE_COLUMNS)
    outages = (
        daily_stats.filter(col("dimension") == _SHOP)
        .join(weekday_baselines, weekday == col("weekday"), "left")
        .withColumn("pause", _gap_days())
        .withColumn(
            "regular",
            when(has_normal_volume & (nearby_normal_days >= _REGULAR_DAYS), day),
        )
        .withColumn("opened", F.min("regular").over(slice_window))
        .withColumn("closed", F.max("regular").over(slice_window))
        .filter((col("pause") > _SHORT_GAP_DAYS) & (day >= col("opened")))
        .filter(day < col("closed"))
        .select(
            *_SLICE_COLUMNS,
            date_add(day, 1).alias("first"),
            date_add(day, "pause").alias("last"),
        )
        .withColumn("day", explode(sequence("first", "last")))
        .join(weekday_baselines, weekday == col("weekday"), "left")
        .groupBy(*_SLICE_COLUMNS, "first")
        .agg(F.count("*"), F.sum("usual"), sqrt(F.sum(col("deviation") ** 2)))
        .toDF(*_SLICE_COLUMNS, "period_start", "days", "usual", "error")
        .withColumns({"grain": lit("day"), "revenue": lit(0)})
    )
    headline = format_string(
        "The shop took no orders for %d days from %s, against a usual %.0f.",
        "days",
        col("period_start").cast("string"),
        "usual",
    )
    score = try_divide("usual", "error")
    return _build_findings(outages, "outage", lit(0), col("usual"), score, headline)


def _periods(daily_stats: DataFrame) -> DataFrame:
    """Roll up each dimension value to every day, week and month in which the shop had orders.

    ``shop`` holds the period's shop-wide totals and ``overall`` holds the value's all-time totals.
    A period in which a value had no orders is zero-filled if at least one order was expected.
    """
    day = col("day")
    period_starts = {"day": day, "week": week_start(day), "month": month_start(day)}
    period_totals = materialize(
        daily_stats.withColumns(period_starts)
        .unpivot(
            [*_SLICE_COLUMNS, *_SUM_COLUMNS], list(period_starts), *_PERIOD_COLUMNS
        )
        .groupBy(*_SLICE_COLUMNS, *_PERIOD_COLUMNS)
        .agg(*_sum_aggregates(), F.count("*").alias("days"))
    )
    total_orders = F.sum("orders").over(Window.partitionBy("grain")).alias("all_orders")
    shop_totals = period_totals.filter(col("dimension") == _SHOP).select(
        *_PERIOD_COLUMNS, struct(*_SUM_COLUMNS, "days").alias(_SHOP), total_orders
    )
    slice_totals = period_totals.groupBy(*_SLICE_COLUMNS, "grain").agg(
        struct(*_sum_aggregates()).alias("overall")
    )
    expected_orders = col("overall.orders") / col("all_orders") * col("shop.orders")
    return (
        slice_totals.join(broadcast(shop_totals), "grain")
        .join(period_totals.drop("days"), [*_SLICE_COLUMNS, *_PERIOD_COLUMNS], "left")
        .fillna(0, _SUM_COLUMNS)
        .filter((col("orders") > 0) | (expected_orders >= 1))
    )


def _detect_share_shifts(period_stats: DataFrame) -> DataFrame:
    """Score each dimension value's share of orders in a period against all other periods."""
    slice_orders = col("orders")
    shop_orders = col("shop.orders")
    total_orders = col("all_orders")
    other_slice_orders = col("overall.orders") - slice_orders
    other_shop_orders = total_orders - shop_orders
    share = slice_orders / shop_orders
    baseline_share = try_divide(other_slice_orders, other_shop_orders)
    # The square root of the likelihood ratio (G-test) statistic approximates a z-score, even when
    # a count is zero.
    pooled_share = col("overall.orders") / total_orders
    contingency_table = [
        cell
        for count, total in (
            (slice_orders, shop_orders),
            (other_slice_orders, other_shop_orders),
        )
        for cell in (
            (count, total * pooled_share),
            (total - count, total * (1 - pooled_share)),
        )
    ]
    g_statistic = sum(
        when(n > 0, 2 * n * log(n / expected)).otherwise(0.0)
        for n, expected in contingency_table
    )
    headline = format_string(
        "%s took %.1f%% of the orders in the %s of %s, against %.1f%% otherwise.",
        _headline_subject(),
        share * 100,
        "grain",
        col("period_start").cast("string"),
        baseline_share * 100,
    )
    candidates = period_stats.filter(
        (col("dimension") != _SHOP) & (other_shop_orders > 0)
    )
    return _build_findings(
        candidates,
        "share_shift",
        share,
        baseline_share,
        sqrt(F.abs(g_statistic)),
        headline,
    )


def _detect_order_value_shifts(period_stats: DataFrame) -> DataFrame:
    """Score each dimension value's geometric mean order value in a period against other periods."""
    count, overall = col("orders"), col("overall")
    other_count = overall.orders - count
    log_mean = try_divide("logs", count)
    baseline_log_mean = try_divide(overall.logs - col("logs"), other_count)
    variance = (
        overall.log_squares / overall.orders - (overall.logs / overall.orders) ** 2
    )
    std_error = sqrt(greatest(variance, lit(1e-6)) * (count**-1 + other_count**-1))
    headline = format_string(
        "%s had a typical order of %.2f in the %s of %s, against %.2f otherwise.",
        _headline_subject(),
        exp(log_mean),
        "grain",
        col("period_start").cast("string"),
        exp(baseline_log_mean),
    )
    candidates = period_stats.filter((count > 1) & (other_count > 1))
    score = (log_mean - baseline_log_mean) / std_error
    return _build_findings(
        candidates,
        "value_shift",
        exp(log_mean),
        exp(baseline_log_mean),
        score,
        headline,
    )


def _detect_trends(period_stats: DataFrame) -> DataFrame:
    """Score the linear trend in each dimension value's weekly orders, using complete weeks only."""
    order_count = col("orders")
    epoch_day = unix_date("period_start")

    def predict_orders(day: Column) -> Column:
        prediction = (
            regr_intercept(order_count, epoch_day)
            + regr_slope(order_count, epoch_day) * day
        )
        return greatest(prediction, lit(0))

    regressions = (
        period_stats.filter((col("grain") == "week") & (col("shop.days") == 7))
        .groupBy(_SLICE_COLUMNS)
        .agg(
            lit("week").alias("grain"),
            F.min("period_start").alias("period_start"),
            F.count("*").alias("weeks"),
            F.sum("revenue").alias("revenue"),
            predict_orders(F.min(epoch_day)).alias("from"),
            predict_orders(F.max(epoch_day)).alias("to"),
            regr_syy(order_count, epoch_day).alias("variation"),
            regr_r2(order_count, epoch_day).alias("fit"),
            avg(order_count).alias("mean"),
        )
        .filter(col("weeks") >= _MIN_WEEKS)
    )
    explained_variation = col("variation") * col("fit")
    # Floor the variance at the mean (Poisson noise), since a few counts can fit a line by chance.
    variance = greatest(
        try_divide(col("variation") - explained_variation, col("weeks") - 2), "mean"
    )
    headline = format_string(
        "%s %s from about %.0f to %.0f orders a week over %d weeks.",
        _headline_subject(),
        when(col("to") > col("from"), "grew").otherwise("shrank"),
        "from",
        "to",
        "weeks",
    )
    score = sqrt(explained_variation / variance)
    return _build_findings(
        regressions, "trend", col("to"), col("from"), score, headline
    )


def _detect_leaders(daily_stats: DataFrame) -> DataFrame:
    """Score each dimension's top value by monthly order count against the runner-up."""
    rank_window = Window.partitionBy("dimension", "period_start").orderBy(
        desc("orders"), "dimension_value"
    )
    leaders = (
        daily_stats.groupBy(
            *_SLICE_COLUMNS, month_start(col("day")).alias("period_start")
        )
        .agg(*_sum_aggregates())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
        .withColumn(
            "second", lead(struct("dimension_value", "orders")).over(rank_window)
        )
        .dropna(subset="second")
        .withColumn("grain", lit("month"))
    )
    leader_orders = col("orders")
    runner_up_orders = col("second.orders")
    headline = format_string(
        "%s led in %s with %d orders, ahead of %s with %d.",
        _headline_subject(),
        date_format("period_start", "MMMM yyyy"),
        leader_orders,
        "second.dimension_value",
        runner_up_orders,
    )
    score = (leader_orders - runner_up_orders) / sqrt(leader_orders + runner_up_orders)
    return _build_findings(
        leaders, "leader", leader_orders, runner_up_orders, score, headline
    )
