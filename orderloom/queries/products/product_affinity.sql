WITH purchases AS (
    SELECT customer_id, product_name, count(*) OVER (PARTITION BY product_name) AS buyers
    FROM $orders WHERE product_name IS NOT NULL GROUP BY customer_id, product_name
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS shared_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product_name < b.product_name
GROUP BY product_a, product_b, buyers_a, buyers_b
HAVING count(*) >= 3
