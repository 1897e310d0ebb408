SELECT rule_name, dims, period_start,
       lag(state) OVER (PARTITION BY rule_name, dims ORDER BY period) AS previous_state,
       state, observed
FROM $alarm_states
QUALIFY state IS DISTINCT FROM previous_state
