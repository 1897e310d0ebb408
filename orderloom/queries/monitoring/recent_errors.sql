SELECT (row_number() OVER (ORDER BY l.ts DESC, event_id DESC))::INTEGER AS recency_rank,
       event_id, log_group, make_timestamp(epoch_us(l.ts)) AS ts, message
FROM log_events l
WHERE ends_with(log_group, '/processor') AND contains(message, 'ERROR')
QUALIFY recency_rank <= 20
