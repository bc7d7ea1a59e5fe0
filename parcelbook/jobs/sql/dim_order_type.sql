-- uses: built_in_types
WITH edited AS (
    SELECT id, status_name, customer_status, src FROM type_order_edit
    QUALIFY write_seq = max(write_seq) OVER (PARTITION BY id)
)
SELECT * FROM edited
UNION ALL
SELECT * FROM built_in_types ANTI JOIN edited USING (id)
