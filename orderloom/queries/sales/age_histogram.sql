SELECT try_cast(floor(whole_age / 5) * 5 AS INTEGER) AS bin_start, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM $orders
GROUP BY ALL
