WITH totals AS (
    SELECT customer_id, (max(max(placed_on)) OVER () - max(placed_on))::INTEGER AS recency_days,
           count(*) AS order_count, sum(total_in_cents)::DECIMAL(18, 2) AS total_spent,
           count(*) OVER () AS everyone
    FROM $orders
    GROUP BY customer_id
)
SELECT * EXCLUDE (everyone),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everyone)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent NULLS FIRST) - 1) // everyone)::INTEGER
           AS spend_score
FROM totals
