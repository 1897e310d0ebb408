WITH orders_then AS (
    WITH order_events AS (FROM main.order_events WHERE arrived_at < TIMESTAMP '2024-12-01')
    FROM $order_table
), customers_then AS (
    WITH profile_writes AS (FROM main.profile_writes WHERE written_at < TIMESTAMP '2024-12-01')
    FROM $customer_table
), versions AS (
    SELECT customer_id, max(write_id) AS latest,
           max(write_id) FILTER (written_at < TIMESTAMP '2024-12-01') AS earlier
    FROM profile_writes WHERE customer_id <> '' GROUP BY customer_id
), items AS (
    SELECT 'orders' AS table_name, c.order_id AS item_key, r.order_id IS NOT NULL AS is_kept,
           to_json(c) AS current_item, to_json(r) AS restored_item,
           c.sequence_number AS current_version, r.sequence_number AS restored_version
    FROM $order_table c LEFT JOIN orders_then r ON c.order_id = r.order_id
    UNION ALL
    SELECT 'customers', c.customer_id, r.customer_id IS NOT NULL, to_json(c), to_json(r),
           latest, earlier
    FROM $customer_table c
    LEFT JOIN customers_then r ON c.customer_id = r.customer_id
    LEFT JOIN versions v ON c.customer_id = v.customer_id
)
SELECT table_name, item_key, if(is_kept, 'reverted', 'removed') AS change_kind,
       if(is_kept, array_to_string(list_sort(list_filter(
           json_keys(current_item),
           lambda field: field <> 'sequence_number'
               AND (current_item ->> field) IS DISTINCT FROM (restored_item ->> field)
       )), ','), NULL) AS changed_fields,
       current_version, restored_version
FROM items
WHERE NOT is_kept OR changed_fields <> ''
