-- The state of each rule on each of its series, in every period from the first point to the last.
WITH measured AS (
    SELECT rule_name, dims, floor(epoch(ts) / period_seconds)::BIGINT AS period,
           any_value([d.dim_value FOR d IN p.dimensions IF d.dim_name = 'stack'][1]) AS stack,
           CASE any_value(statistic) WHEN 'Sum' THEN sum(metric_value)
                WHEN 'Average' THEN avg(metric_value) ELSE max(metric_value) END AS observed
    FROM $points p JOIN alarm_rules r USING (metric_namespace, metric_name)
    WHERE list_has_all(p.dimensions, r.dimensions)
    GROUP BY ALL
), calendar AS (
    SELECT rule_name, dims, stack, unnest(range(min(period), max(period) + 1)) AS period
    FROM measured
    GROUP BY rule_name, dims, stack
)
SELECT c.rule_name, c.dims, c.stack, c.period, period_seconds,
       make_timestamp(c.period * period_seconds * 1000000) AS period_start,
       max(m.observed) FILTER (m.period = c.period) AS observed,
       CASE WHEN count(*) FILTER (m.observed > threshold) = any_value(evaluation_periods) THEN 'ALARM'
            WHEN count(m.observed) = 0 AND any_value(missing_policy) IS NULL THEN 'INSUFFICIENT_DATA'
            ELSE 'OK' END AS state
FROM calendar c
JOIN alarm_rules USING (rule_name)
LEFT JOIN measured m ON m.rule_name = c.rule_name AND m.dims = c.dims
    AND m.period BETWEEN c.period - evaluation_periods + 1 AND c.period
GROUP BY ALL
