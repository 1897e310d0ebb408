WITH ranked AS (
    SELECT date_trunc('week', placed_on)::DATE AS week_start, category,
           (row_number() OVER (PARTITION BY week_start, category
                               ORDER BY round(sum(total_amount), 2) DESC, product_name))::INTEGER
               AS sales_rank,
           product_name, sum(total_amount) AS revenue,
           revenue / sum(revenue) OVER (PARTITION BY week_start, category) AS revenue_share
    FROM $orders
    WHERE product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY week_start, category, product_name
)
SELECT r.*, earlier.sales_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.category = r.category AND earlier.product_name = r.product_name
    AND earlier.week_start = r.week_start - 7
WHERE r.sales_rank <= 3
