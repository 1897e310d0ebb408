SELECT metric_namespace, metric_name, dims,
       coalesce(sum(metric_value) FILTER (is_recent), 0) AS hour_total,
       count(*) FILTER (is_recent) AS point_count
FROM (SELECT *, date_trunc('hour', ts) = TIMESTAMP '2025-01-31 23:00:00' AS is_recent FROM $points)
GROUP BY ALL
