SELECT payment_method, device_type, count(*) AS transaction_count,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_users
FROM $orders
GROUP BY ALL
