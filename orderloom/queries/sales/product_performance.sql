SELECT product_name, category, count(*) AS order_count,
       sum(whole_quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value, avg(discount_percentage) AS avg_discount,
       count(DISTINCT customer_id) AS unique_buyers, avg(total_amount / quantity) AS avg_item_price,
       (dense_rank() OVER (ORDER BY round(sum(total_amount), 2) DESC))::INTEGER AS revenue_rank
FROM $orders
GROUP BY product_name, category
