-- What each replayed run writes.
-- uses: replayed_runs
WITH seen AS (
    SELECT * FROM ozon_order JOIN replayed_runs ON captured_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY load_time, id ORDER BY captured_at DESC) = 1
)
SELECT id, order_number, date_trunc('second', from_d) AS from_d, date_trunc('second', to_d) AS to_d,
    total_price::FLOAT AS total_price, ozon_status,
    coalesce(customer_id, -1) AS customer_id, posting_number, load_time AS update_date
FROM seen
WHERE from_d >= since AND order_number IS NOT NULL AND total_price IS NOT NULL AND posting_number IS NOT NULL
