WITH states AS (
    SELECT * FROM customer_store
    UNION BY NAME
    SELECT * FROM profile_writes WHERE customer_id <> ''
), versions AS (
    SELECT *, make_timestamp(epoch_us(written_at)) AS valid_from
    FROM states
    QUALIFY row(age, location, loyalty_tier) IS DISTINCT FROM lag(row(age, location, loyalty_tier))
        OVER (PARTITION BY customer_id ORDER BY write_id NULLS FIRST)
)
SELECT customer_id, row_number() OVER history AS version_no, age, location, loyalty_tier, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY customer_id ORDER BY write_id NULLS FIRST)
