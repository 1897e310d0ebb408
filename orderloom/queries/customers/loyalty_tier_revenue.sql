WITH writes AS (
    SELECT customer_id, make_timestamp(epoch_us(written_at)) AS written_at, loyalty_tier
    FROM profile_writes
    QUALIFY row_number() OVER (PARTITION BY customer_id, written_at ORDER BY write_id DESC) = 1
)
SELECT date_trunc('month', placed_on)::DATE AS order_month,
       coalesce(w.customer_id, s.customer_id) IS NOT NULL AS has_profile,
       CASE WHEN w.customer_id IS NULL THEN s.loyalty_tier ELSE w.loyalty_tier END AS loyalty_tier,
       count(*) AS order_count, count(DISTINCT o.customer_id) AS unique_customers,
       sum(total_amount) AS total_revenue
FROM $orders o
ASOF LEFT JOIN writes w ON w.customer_id = o.customer_id AND o.order_timestamp >= w.written_at
LEFT JOIN customer_store s ON s.customer_id = o.customer_id
GROUP BY ALL
