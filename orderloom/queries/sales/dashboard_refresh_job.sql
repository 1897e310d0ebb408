WITH labelled AS (
    SELECT unnest(['segment', 'heatmap', 'payment', 'age', 'discount', 'product']) AS chart,
           unnest([customer_segment, printf('%d-%02d', order_weekday, order_hour), payment_method,
                   (floor(whole_age / 5) * 5)::HUGEINT::VARCHAR, discount_percentage::VARCHAR,
                   product_name]) AS label,
           total_amount
    FROM $orders
)
SELECT chart, label, count(*) AS order_count, sum(total_amount) AS revenue
FROM labelled
WHERE chart <> 'product' OR label IS NOT NULL
GROUP BY chart, label
QUALIFY chart <> 'product'
     OR row_number() OVER (PARTITION BY chart ORDER BY round(revenue, 2) DESC, label) <= 10
