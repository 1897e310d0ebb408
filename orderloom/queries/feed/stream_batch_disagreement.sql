WITH feed AS (
    SELECT DISTINCT *, customer_age IS NOT NULL AND total_amount IS NOT NULL AS is_streamed
    FROM $events
), shared AS (
    SELECT * FROM feed WHERE is_valid AND is_streamed
)
SELECT * FROM (
    SELECT sequence_number, 'kept' AS aspect, order_id,
           is_valid::VARCHAR AS batch_value, is_streamed::VARCHAR AS stream_value
    FROM feed
    UNION ALL
    SELECT sequence_number, 'customer_segment', order_id, 'Silent', 'Boomer'
    FROM shared WHERE customer_age >= 70
    UNION ALL
    SELECT sequence_number, 'is_high_value', order_id, 'true', 'false'
    FROM shared WHERE total_amount = 500
    UNION ALL
    SELECT sequence_number, 'order_hour', order_id,
           strftime(order_timestamp, '%Y-%m-%d %H'), strftime(as_written, '%Y-%m-%d %H')
    FROM shared
)
WHERE batch_value <> stream_value
