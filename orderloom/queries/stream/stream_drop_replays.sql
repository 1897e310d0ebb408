SELECT DISTINCT sequence_number, arrived_at, order_id, customer_id, order_date, total_amount
FROM $events
