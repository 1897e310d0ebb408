SELECT discount_percentage, count(*) AS order_count, sum(total_amount) AS total_revenue
FROM $orders
GROUP BY ALL
