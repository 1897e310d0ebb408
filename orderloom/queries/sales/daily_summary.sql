SELECT year(placed_on)::INTEGER AS order_year, month(placed_on)::INTEGER AS order_month,
       day(placed_on)::INTEGER AS order_day, order_weekday, order_weekday IN (1, 7) AS is_weekend,
       count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
       max(total_amount) AS max_order_value, min(total_amount) AS min_order_value,
       sum(whole_quantity)::BIGINT AS total_items_sold,
       avg(discount_percentage) AS avg_discount_rate,
       count(*) FILTER (discount_percentage > 0) AS discounted_orders,
       count(*) FILTER (total_amount >= 500) AS high_value_orders,
       count(*) FILTER (is_prime_member) AS prime_orders,
       count(*) / count(DISTINCT customer_id) AS conversion_rate
FROM $orders
GROUP BY ALL
