WITH runs AS (
    SELECT *, period - row_number() OVER (PARTITION BY rule_name, dims ORDER BY period) AS run
    FROM $alarm_states WHERE state = 'ALARM'
), incidents AS (
    SELECT rule_name, dims, stack, run, min(period_start) AS started_at,
           max(period_start + to_seconds(period_seconds)) AS ended_at, max(observed) AS peak
    FROM runs GROUP BY ALL
), errors AS (
    SELECT log_group, make_timestamp(epoch_us(ts)) AS ts FROM log_events WHERE message ILIKE '%error%'
)
SELECT rule_name, dims, started_at, ended_at, peak, count(ts) AS error_lines, min(ts) AS first_error_at
FROM incidents
LEFT JOIN errors ON starts_with(log_group, stack || '/')
    AND ts >= started_at - INTERVAL 10 MINUTE AND ts < ended_at
GROUP BY ALL
