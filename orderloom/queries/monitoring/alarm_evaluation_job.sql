SELECT rule_name, dims, period_start, observed, state FROM $alarm_states
