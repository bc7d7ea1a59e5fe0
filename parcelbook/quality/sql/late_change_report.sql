-- uses: current_headers
WITH states(table_name, marketplace, id, order_id, captured_at) AS (
    SELECT 'wb_order', 'WB', id, id, captured_at FROM wb_order
    UNION
    SELECT 'wb_order_position', 'WB', id, order_id, captured_at FROM wb_order_position
    UNION
    SELECT 'ozon_order', 'OZON', id, id, captured_at FROM ozon_order
    UNION
    SELECT 'ozon_order_position', 'OZON', id, order_id, captured_at FROM ozon_order_position
    UNION
    SELECT 'ozon_order_return', 'OZON', id, order_id, captured_at FROM ozon_order_return
), marked AS (
    SELECT *, captured_at = min(captured_at) OVER (PARTITION BY table_name, id) AS is_first FROM states
), lags AS (
    SELECT table_name, date_diff('month', from_d, s.captured_at)::INT AS lag_months, count(*) AS state_count,
        count(*) FILTER (is_first) AS first_count
    FROM marked s
    JOIN current_headers h ON h.marketplace = s.marketplace AND h.id = s.order_id
    WHERE from_d IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(state_count) OVER (PARTITION BY table_name ORDER BY lag_months)
    / sum(state_count) OVER (PARTITION BY table_name) AS covered_share
FROM lags
