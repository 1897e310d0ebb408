SELECT customer_segment, customer_location, is_prime_member,
       count(DISTINCT customer_id) AS unique_customers, count(*) AS total_orders,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
       avg(whole_age) AS avg_age, sum(whole_quantity)::BIGINT AS total_items,
       avg(items_viewed) AS avg_items_viewed, avg(session_duration_seconds) AS avg_session_duration,
       count(*) / count(DISTINCT customer_id) AS orders_per_customer
FROM $orders
GROUP BY ALL
