SELECT customer_id, count(*) AS total_purchases, sum(total_amount) AS total_spent,
       min(order_timestamp) AS first_purchase_at, max(order_timestamp) AS last_purchase_at,
       last(order_id ORDER BY order_timestamp, order_id) AS last_order_id
FROM $orders
GROUP BY ALL
