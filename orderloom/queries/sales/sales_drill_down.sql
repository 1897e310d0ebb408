SELECT placed_on AS order_day, customer_segment, category, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value
FROM $orders
WHERE placed_on >= DATE '2024-11-25' AND placed_on < DATE '2024-12-09'
  AND category IN ('Kitchen', 'Garden', 'Camping') AND customer_segment IN ('Millennial', 'Gen X')
GROUP BY ALL
