WITH weeks AS (
    SELECT customer_id, total_amount, date_trunc('week', placed_on)::DATE AS order_week,
           min(order_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM $orders
), sizes AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(total_amount) AS revenue
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
