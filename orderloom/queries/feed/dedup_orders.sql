SELECT order_id, sequence_number, customer_id, order_date, quantity, total_amount, is_valid,
       count(*) OVER (PARTITION BY order_id) AS copies,
       count(DISTINCT sequence_number) OVER (PARTITION BY order_id) AS versions
FROM $events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY is_valid DESC, sequence_number DESC) = 1
