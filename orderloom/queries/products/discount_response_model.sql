WITH lines AS (
    SELECT category, count(*) AS order_count,
           regr_intercept(quantity, discount_percentage) AS intercept,
           regr_slope(quantity, discount_percentage) AS slope,
           regr_r2(quantity, discount_percentage) AS r_squared,
           unnest([0, 5, 10, 15, 20, 25]) AS best_discount
    FROM $orders
    WHERE category IS NOT NULL AND discount_percentage IS NOT NULL
    GROUP BY category
    HAVING count(*) >= 30 AND count(DISTINCT discount_percentage) > 1 AND count(DISTINCT quantity) > 1
)
SELECT * FROM lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY category
    ORDER BY (intercept + slope * best_discount) * (1 - best_discount / 100) DESC, best_discount)
