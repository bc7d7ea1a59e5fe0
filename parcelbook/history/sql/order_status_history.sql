-- uses: captured_headers
WITH starts AS (
    SELECT * FROM captured_headers
    WINDOW record AS (PARTITION BY marketplace, id ORDER BY captured_at)
    QUALIFY [status_name, customer_status] IS DISTINCT FROM lag([status_name, customer_status]) OVER record
)
SELECT marketplace, id AS order_id, (row_number() OVER periods)::INT AS period_no, status_name, customer_status,
    captured_at AS valid_from, lead(captured_at) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY marketplace, id ORDER BY captured_at)
