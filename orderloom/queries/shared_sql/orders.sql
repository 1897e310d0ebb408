-- The latest valid version of each order.
SELECT *,
       order_timestamp::DATE AS placed_on,
       (dayofweek(order_timestamp) + 1)::INTEGER AS order_weekday,
       hour(order_timestamp)::INTEGER AS order_hour,
       ['Night', 'Morning', 'Afternoon', 'Evening'][order_hour // 6 + 1] AS day_part,
       try_cast(trunc(quantity) AS BIGINT) AS whole_quantity,
       trunc(customer_age) AS whole_age,
       CASE WHEN customer_age < 25 THEN 'Gen Z' WHEN customer_age < 40 THEN 'Millennial'
            WHEN customer_age < 55 THEN 'Gen X' WHEN customer_age < 70 THEN 'Boomer'
            ELSE 'Silent' END AS customer_segment,
       try_cast(total_amount::VARCHAR AS DECIMAL(18, 2)) AS total_in_cents
FROM $events
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequence_number DESC) = 1
