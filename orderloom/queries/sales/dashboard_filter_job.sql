WITH marked AS (
    SELECT *, date_trunc('month', placed_on) = DATE '2024-12-01' AS in_december,
           customer_segment IN ('Gen Z', 'Millennial') AS is_young
    FROM $orders
), viewed AS (
    SELECT 'december' AS view_name, * FROM marked WHERE in_december
    UNION ALL
    SELECT 'young', * FROM marked WHERE is_young
    UNION ALL
    SELECT 'combined', * FROM marked
    WHERE in_december AND is_young AND category IN ('Kitchen', 'Garden')
), labelled AS (
    SELECT view_name,
           unnest(['segment', 'heatmap', 'payment', 'age', 'discount', 'product']) AS chart,
           unnest([customer_segment, printf('%d-%02d', order_weekday, order_hour), payment_method,
                   (floor(whole_age / 5) * 5)::HUGEINT::VARCHAR, discount_percentage::VARCHAR,
                   product_name]) AS label,
           total_amount
    FROM viewed
)
SELECT view_name, chart, label, count(*) AS order_count, sum(total_amount) AS revenue
FROM labelled
WHERE chart <> 'product' OR label IS NOT NULL
GROUP BY view_name, chart, label
QUALIFY chart <> 'product' OR 10 >= row_number() OVER (
    PARTITION BY view_name, chart ORDER BY round(revenue, 2) DESC, label)
