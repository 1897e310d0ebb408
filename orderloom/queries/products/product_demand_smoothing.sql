WITH RECURSIVE daily AS MATERIALIZED (
    SELECT product_name, placed_on, sum(quantity) AS demand, max(placed_on) OVER () AS last_day
    FROM $orders WHERE product_name IS NOT NULL GROUP BY product_name, placed_on
), states AS (
    SELECT product_name, min(placed_on) AS today, last_day, 1 AS day_count,
           arg_min(demand, placed_on) AS demand_level, 0::DOUBLE AS demand_trend
    FROM daily GROUP BY product_name, last_day
    UNION ALL
    SELECT s.product_name, today + 1, s.last_day, day_count + 1,
           0.3 * coalesce(demand, 0) + 0.7 * (demand_level + demand_trend) AS new_level,
           0.1 * (new_level - demand_level) + 0.9 * demand_trend
    FROM states s LEFT JOIN daily d ON d.product_name = s.product_name AND d.placed_on = today + 1
    WHERE today < s.last_day
)
SELECT product_name, day_count, demand_level, demand_trend,
       greatest(7 * demand_level + 28 * demand_trend, 0) AS next_week_units
FROM states
WHERE today = last_day
