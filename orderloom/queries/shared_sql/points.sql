-- The metric points that have a value, with the name of their series.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts),
       coalesce(array_to_string(
           [d.dim_name || '=' || d.dim_value FOR d IN list_sort(dimensions)], ','), '') AS dims
FROM metric_points
WHERE metric_value IS NOT NULL
