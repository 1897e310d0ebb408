WITH cells AS (
    SELECT unnest(['category', 'customer_location', 'device_type', 'payment_method',
                   'referral_source']) AS dimension_name,
           unnest([category, customer_location, device_type, payment_method,
                   referral_source]) AS dimension_value,
           month(placed_on) AS order_month, total_in_cents
    FROM $orders
    WHERE placed_on BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
), totals AS (
    SELECT dimension_name, dimension_value,
           coalesce(sum(total_in_cents) FILTER (order_month = 11), 0)::DECIMAL(18, 2) AS revenue_before,
           coalesce(sum(total_in_cents) FILTER (order_month = 12), 0)::DECIMAL(18, 2) AS revenue_after
    FROM cells GROUP BY ALL
)
SELECT *, (revenue_after - revenue_before)::DECIMAL(18, 2) AS revenue_change,
       (row_number() OVER (PARTITION BY dimension_name
                           ORDER BY abs(revenue_change) DESC, dimension_value NULLS LAST))::INTEGER
           AS driver_rank
FROM totals
