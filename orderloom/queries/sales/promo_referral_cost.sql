SELECT promo_code_used, referral_source, count(*) AS order_count,
       count(*) FILTER (NOT is_returning_customer) AS new_customer_orders,
       sum(total_amount) AS total_revenue,
       sum(coalesce(discount_amount, subtotal * discount_percentage / 100, 0)) AS discount_cost,
       avg(coalesce(discount_percentage, 0)) AS avg_discount_rate
FROM $orders
GROUP BY ALL
