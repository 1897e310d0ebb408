SELECT DISTINCT sequence_number, order_id,
       concat_ws(',', if(order_id IS NULL, 'order_id', NULL),
                 if(customer_id IS NULL, 'customer_id', NULL), if(price > 0, NULL, 'price'),
                 if(quantity > 0, NULL, 'quantity'), if(total_amount > 0, NULL, 'total_amount'),
                 if(order_timestamp IS NULL, 'order_date', NULL)) AS failed_fields,
       if(failed_fields = 'order_date', 'bad_timestamp', 'filtered') AS stage,
       bool_or(is_valid) OVER (PARTITION BY order_id) AS has_valid_copy
FROM $events
QUALIFY NOT is_valid
