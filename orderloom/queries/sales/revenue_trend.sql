WITH daily AS (
    SELECT category, placed_on AS order_day, sum(total_amount) AS revenue FROM $orders GROUP BY ALL
)
SELECT d.category, d.order_day, d.revenue,
       sum(e.revenue) FILTER (e.order_day > d.order_day - 7) / 7 AS avg_7_days,
       coalesce(sum(e.revenue) FILTER (e.order_day = d.order_day - 7), 0) AS week_ago_revenue,
       d.revenue / nullif(week_ago_revenue, 0) AS week_ratio,
       sum(e.revenue) FILTER (e.order_day >= date_trunc('month', d.order_day)) AS month_to_date
FROM daily d JOIN daily e ON e.category IS NOT DISTINCT FROM d.category AND e.order_day <= d.order_day
GROUP BY d.category, d.order_day, d.revenue
