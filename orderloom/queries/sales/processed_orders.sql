SELECT order_id, order_timestamp,
       year(placed_on)::INTEGER AS order_year, month(placed_on)::INTEGER AS order_month,
       day(placed_on)::INTEGER AS order_day, order_hour, order_weekday,
       week(placed_on)::INTEGER AS order_week, quarter(placed_on)::INTEGER AS order_quarter,
       order_weekday IN (1, 7) AS is_weekend, day_part,
       customer_id, try_cast(whole_age AS INTEGER) AS customer_age, customer_location,
       customer_segment, is_returning_customer, is_prime_member,
       product_name, category, try_cast(whole_quantity AS INTEGER) AS quantity, price,
       total_amount / quantity AS revenue_per_item,
       subtotal, discount_percentage, discount_amount, total_amount,
       coalesce(discount_percentage > 0, false) AS is_discounted,
       CASE WHEN total_amount < 50 THEN 'Small' WHEN total_amount < 200 THEN 'Medium'
            WHEN total_amount < 500 THEN 'Large' ELSE 'Extra Large' END AS order_size_category,
       total_amount >= 500 AS is_high_value,
       payment_method, shipping_method, device_type, referral_source, promo_code_used,
       estimated_delivery_days, session_duration_seconds, items_viewed,
       TIMESTAMP '2025-02-15' AS processing_timestamp, 'orders_etl_20250215_000000' AS etl_batch_id
FROM $orders
