-- The keyed order table after the feed. Amounts are rounded from their shortest decimal form.
SELECT * EXCLUDE (is_new)
FROM (
    SELECT *, false AS is_new FROM order_store
    UNION ALL BY NAME
    SELECT * EXCLUDE (arrived_at) REPLACE (
               try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price,
               try_cast(subtotal::VARCHAR AS DECIMAL(18, 2)) AS subtotal,
               try_cast(discount_amount::VARCHAR AS DECIMAL(18, 2)) AS discount_amount,
               try_cast(total_amount::VARCHAR AS DECIMAL(18, 2)) AS total_amount),
           true AS is_new
    FROM order_events
    WHERE order_id <> ''
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequence_number DESC, is_new DESC) = 1
