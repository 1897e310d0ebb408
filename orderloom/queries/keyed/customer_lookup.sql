SELECT request_id, lookup_key, customer_id IS NOT NULL AS is_found, c.*
FROM lookup_requests LEFT JOIN $customer_table c ON customer_id = lookup_key
WHERE request_kind = 'customer'
