-- The order feed, with its times in UTC and whether each row is valid.
SELECT *,
       coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND price > 0 AND quantity > 0
                AND total_amount > 0 AND order_timestamp IS NOT NULL, false) AS is_valid
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
           regexp_extract(order_date, ':\d\d(\.\d+)?([+-]\d\d:\d\d)', 2) AS zone_offset,
           CASE WHEN order_date NOT LIKE '0000%' AND regexp_full_match(
                    order_date,
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                    || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                THEN try_cast(left(order_date, length(order_date) - length(zone_offset)) AS TIMESTAMP)
           END AS as_written,
           as_written - coalesce(try_cast(ltrim(zone_offset, '+') || ':00' AS INTERVAL),
                                 INTERVAL 0 SECOND) AS order_timestamp
    FROM order_events
)
