-- What each replayed run writes.
-- uses: replayed_runs
WITH h AS (
    SELECT * FROM ozon_order JOIN replayed_runs ON captured_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY load_time, id ORDER BY captured_at DESC) = 1
), c AS (
    SELECT * FROM ozon_order_position JOIN replayed_runs ON captured_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY load_time, id ORDER BY captured_at DESC) = 1
)
SELECT c.id, good_id, c.total_price::FLOAT AS total_price, coalesce(sale_price, c.total_price)::FLOAT AS sale_price,
    market_price::FLOAT AS market_price, order_id, currency_code, quantity, c.load_time AS update_date
FROM c JOIN h ON h.id = c.order_id AND h.load_time = c.load_time
WHERE h.from_d >= h.since
