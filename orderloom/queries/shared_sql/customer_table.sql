-- The keyed customer table after all profile writes.
SELECT * EXCLUDE (write_id, written_at)
FROM (
    SELECT * FROM customer_store
    UNION ALL BY NAME
    SELECT * FROM profile_writes WHERE customer_id <> ''
)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY write_id DESC NULLS LAST) = 1
