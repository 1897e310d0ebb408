SELECT customer_segment, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS order_share,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT customer_id) / sum(count(DISTINCT customer_id)) OVER () AS customer_share
FROM $orders
GROUP BY customer_segment
