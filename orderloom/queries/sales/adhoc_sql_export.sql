SELECT product_name, loyalty_tier, count(*) AS order_count, sum(total_amount) AS total_revenue,
       avg(estimated_delivery_days) AS avg_delivery_days
FROM $orders LEFT JOIN customer_store USING (customer_id)
GROUP BY ALL
