-- uses: current_headers
-- uses: stage_wb_order, replayed_wb_order
-- uses: stage_wb_order_position, replayed_wb_order_position
-- uses: stage_ozon_order, replayed_ozon_order
-- uses: stage_ozon_order_position, replayed_ozon_order_position
-- uses: stage_ozon_order_return, replayed_ozon_order_return
WITH reloaded AS (
    SELECT 'wb_order' AS table_name, * FROM stage_wb_order
    UNION ALL BY NAME
    SELECT 'wb_order_position' AS table_name, * FROM stage_wb_order_position
    UNION ALL BY NAME
    SELECT 'ozon_order' AS table_name, * FROM stage_ozon_order
    UNION ALL BY NAME
    SELECT 'ozon_order_position' AS table_name, * FROM stage_ozon_order_position
    UNION ALL BY NAME
    SELECT 'ozon_order_return' AS table_name, * FROM stage_ozon_order_return
), written AS (
    SELECT 'wb_order' AS table_name, * FROM replayed_wb_order
    UNION ALL BY NAME
    SELECT 'wb_order_position' AS table_name, * FROM replayed_wb_order_position
    UNION ALL BY NAME
    SELECT 'ozon_order' AS table_name, * FROM replayed_ozon_order
    UNION ALL BY NAME
    SELECT 'ozon_order_position' AS table_name, * FROM replayed_ozon_order_position
    UNION ALL BY NAME
    SELECT 'ozon_order_return' AS table_name, * FROM replayed_ozon_order_return
), due AS (
    SELECT table_name, id, order_id, row(*COLUMNS(* EXCLUDE (update_date))) AS state FROM reloaded
), stored AS (
    SELECT table_name, id, row(*COLUMNS(* EXCLUDE (update_date))) AS state FROM written
    QUALIFY update_date = max(update_date) OVER (PARTITION BY table_name, id)
)
SELECT table_name, date_trunc('month', from_d)::DATE AS order_month, count(*) AS records,
    count(*) FILTER (stored.id IS NULL) AS missing,
    count(stored.id) FILTER (stored.state IS DISTINCT FROM due.state) AS outdated
FROM due
LEFT JOIN stored USING (table_name, id)
JOIN current_headers h ON lower(h.marketplace) = split_part(table_name, '_', 1) AND h.id = coalesce(order_id, due.id)
GROUP BY ALL
