SELECT curve_name, dims,
       time_bucket(to_seconds(period_seconds), ts, TIMESTAMP '1970-01-01') AS period_start,
       panel, statistic,
       CASE statistic WHEN 'Sum' THEN sum(metric_value) WHEN 'Average' THEN avg(metric_value)
            ELSE max(metric_value) END AS observed
FROM $points p JOIN panel_series c USING (metric_namespace, metric_name)
WHERE list_has_all(p.dimensions, c.dimensions)
GROUP BY curve_name, dims, period_start, panel, statistic
