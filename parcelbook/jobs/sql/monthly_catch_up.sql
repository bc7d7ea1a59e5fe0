-- All 24 runs spelled out, each with the records as it sees them.
WITH runs AS (
    SELECT due, greatest(due - INTERVAL 2 MONTH, TIMESTAMP '2020-01-01') AS since
    FROM generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH) months(due)
), headers AS (
    SELECT * FROM ozon_order JOIN runs ON captured_at < due
    QUALIFY row_number() OVER (PARTITION BY due, id ORDER BY captured_at DESC) = 1 AND from_d >= since
), children AS (
    SELECT * FROM (
        SELECT 'ozon_order_position' AS table_name, id, order_id, coalesce(sale_price, total_price) AS price,
            captured_at
        FROM ozon_order_position
        UNION ALL
        SELECT 'ozon_order_return', id, order_id, market_price, captured_at FROM ozon_order_return
    ) JOIN runs ON captured_at < due
    QUALIFY row_number() OVER (PARTITION BY due, table_name, id ORDER BY captured_at DESC) = 1
), written AS (
    SELECT 'ozon_order' AS table_name, id, id AS order_id, ozon_status AS status, total_price::FLOAT AS price,
        due AS update_date
    FROM headers
    WHERE order_number IS NOT NULL AND total_price IS NOT NULL AND posting_number IS NOT NULL
    UNION ALL
    SELECT table_name, c.id, order_id, NULL, price::FLOAT, c.due
    FROM children c JOIN headers h ON h.id = c.order_id AND h.due = c.due
)
SELECT * FROM written
QUALIFY update_date = max(update_date) OVER (PARTITION BY table_name, id)
