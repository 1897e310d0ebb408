WITH feed AS (
    SELECT * REPLACE (try_cast(total_amount::VARCHAR AS DECIMAL(18, 2)) AS total_amount)
    FROM order_events
    WHERE order_id IS NOT NULL AND sequence_number <= (SELECT max(sequence_number) FROM order_store)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequence_number DESC) = 1
)
SELECT order_id,
       CASE WHEN s.order_id IS NULL THEN 'missing_in_store'
            WHEN f.order_id IS NULL THEN 'missing_in_feed'
            WHEN s.sequence_number < f.sequence_number THEN 'store_behind'
            WHEN s.sequence_number > f.sequence_number THEN 'store_ahead'
            WHEN s.customer_id IS DISTINCT FROM f.customer_id
              OR s.quantity IS DISTINCT FROM f.quantity
              OR s.total_amount IS DISTINCT FROM f.total_amount THEN 'values_differ' END AS status,
       s.sequence_number AS store_sequence, f.sequence_number AS feed_sequence,
       s.total_amount AS store_total, f.total_amount AS feed_total
FROM order_store s FULL JOIN feed f USING (order_id)
WHERE status IS NOT NULL
