SELECT order_hour, day_part, count(*) AS order_count, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM $orders
GROUP BY ALL
