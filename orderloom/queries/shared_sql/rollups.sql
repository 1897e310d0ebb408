-- Every series per minute, five minutes and hour.
SELECT metric_namespace, metric_name, dims, period_seconds,
       time_bucket(to_seconds(period_seconds), ts, TIMESTAMP '1970-01-01') AS period_start,
       count(*) AS point_count, sum(metric_value) AS sum_value, avg(metric_value) AS avg_value,
       max(metric_value) AS max_value
FROM (SELECT *, unnest([60, 300, 3600]) AS period_seconds FROM $points)
GROUP BY ALL
