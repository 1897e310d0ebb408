SELECT coalesce(nullif(concat_ws(',',
           CASE grouping(customer_segment) WHEN 0 THEN 'customer_segment' END,
           CASE grouping(category) WHEN 0 THEN 'category' END,
           CASE grouping(device_type) WHEN 0 THEN 'device_type' END,
           CASE grouping(referral_source) WHEN 0 THEN 'referral_source' END), ''), 'all') AS grouped_by,
       customer_segment, category, device_type, referral_source, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value
FROM $orders
GROUP BY CUBE (customer_segment, category, device_type, referral_source)
HAVING count(*) > 0
