SELECT (row_number() OVER (ORDER BY round(sum(total_amount), 2) DESC, product_name))::INTEGER
           AS sales_rank,
       product_name, count(*) AS order_count, sum(total_amount) AS total_revenue
FROM $orders
WHERE product_name IS NOT NULL
GROUP BY product_name
QUALIFY sales_rank <= 10
