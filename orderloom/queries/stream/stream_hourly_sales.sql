SELECT date_trunc('hour', order_timestamp) AS hour_start, category, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers, sum(total_amount) AS total_revenue
FROM $orders
GROUP BY ALL
