SELECT request_id, lookup_key, order_id IS NOT NULL AS is_found, order_store.*
FROM lookup_requests LEFT JOIN order_store ON order_id = lookup_key
WHERE request_kind = 'order'
