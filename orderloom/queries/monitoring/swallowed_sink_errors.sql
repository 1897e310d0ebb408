WITH calls AS (
    SELECT log_group, call_id,
           make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts,
           count(*) FILTER (starts_with(message, 'Error saving order')) AS save_errors,
           count(*) FILTER (starts_with(message, 'Error landing file')) AS land_errors,
           last(regexp_extract_all(message, '\d+') ORDER BY ts, event_id) FILTER (
               regexp_full_match(message, 'Batch done: processed=\d{1,9} failed=\d{1,9}')) AS reported
    FROM log_events
    WHERE ends_with(log_group, '/processor') AND call_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (reported), reported[1]::BIGINT AS reported_processed,
       reported[2]::BIGINT AS reported_failed, coalesce(reported_failed = 0, false) AS is_silent
FROM calls
WHERE save_errors + land_errors > 0
