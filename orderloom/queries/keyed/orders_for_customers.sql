SELECT * FROM $order_table
WHERE customer_id IN (SELECT lookup_key FROM lookup_requests WHERE request_kind = 'customer_orders')
