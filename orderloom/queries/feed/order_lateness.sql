WITH arrivals AS (
    SELECT DISTINCT sequence_number, arrived_at::DATE AS arrival_day,
           (arrived_at::DATE - order_timestamp::DATE)::INTEGER AS days_late,
           (epoch_us(arrived_at) - epoch_us(order_timestamp)) / 1e6 AS delay
    FROM $events
    WHERE order_timestamp IS NOT NULL
)
SELECT arrival_day, days_late, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS day_share,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM arrivals
GROUP BY arrival_day, days_late
