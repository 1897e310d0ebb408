WITH priced AS (
    SELECT order_id,
           round(price::VARCHAR::DECIMAL(24, 8) * quantity::VARCHAR::DECIMAL(24, 8), 2)
               ::DECIMAL(18, 2) AS expected_subtotal,
           round(expected_subtotal * coalesce(discount_percentage, 0) * 0.01, 2)
               ::DECIMAL(18, 2) AS expected_discount,
           (expected_subtotal - expected_discount)::DECIMAL(18, 2) AS expected_total,
           (total_in_cents - expected_total)::DECIMAL(18, 2) AS total_gap,
           [abs(subtotal::VARCHAR::DECIMAL(18, 2) - expected_subtotal),
            abs(discount_amount::VARCHAR::DECIMAL(18, 2) - expected_discount),
            abs(total_gap)] AS gaps
    FROM $orders
)
SELECT * EXCLUDE (gaps),
       CASE WHEN list_max(gaps) > 0.01 THEN 'mispriced' WHEN list_count(gaps) < 3 THEN 'incomplete'
            ELSE 'rounding' END AS finding
FROM priced
WHERE list_max(gaps) > 0 OR list_count(gaps) < 3
