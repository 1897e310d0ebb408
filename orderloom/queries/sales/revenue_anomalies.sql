WITH daily AS (
    SELECT category, placed_on AS order_day, sum(total_amount) AS revenue
    FROM $orders WHERE category IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT category,
           unnest(generate_series(min(order_day), (SELECT max(order_day) FROM daily),
                                  INTERVAL 1 DAY))::DATE AS order_day
    FROM daily GROUP BY category
), filled AS (
    SELECT category, order_day, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN daily USING (category, order_day)
)
SELECT d.category, d.order_day, d.revenue, avg(e.revenue) AS expected_revenue,
       stddev_samp(e.revenue) AS spread, (d.revenue - expected_revenue) / spread AS z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'slump' END AS direction
FROM filled d JOIN filled e ON e.category = d.category AND d.order_day - e.order_day BETWEEN 1 AND 28
GROUP BY d.category, d.order_day, d.revenue
HAVING count(*) = 28 AND spread >= 0.01 AND abs(z_score) > 3
