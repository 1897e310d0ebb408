SELECT payment_method, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS order_share
FROM $orders
GROUP BY payment_method
