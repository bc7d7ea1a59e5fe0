WITH sources AS (
    SELECT 'wb_order' AS table_name, * FROM wb_order
    UNION ALL BY NAME
    SELECT 'wb_order_position' AS table_name, * FROM wb_order_position
    UNION ALL BY NAME
    SELECT 'ozon_order' AS table_name, * FROM ozon_order
    UNION ALL BY NAME
    SELECT 'ozon_order_position' AS table_name, * FROM ozon_order_position
    UNION ALL BY NAME
    SELECT 'ozon_order_return' AS table_name, * FROM ozon_order_return
), captures AS (
    SELECT table_name, id, captured_at, row(*COLUMNS(* EXCLUDE (captured_at))) AS state FROM sources
), kinds AS (
    SELECT table_name, date_trunc('month', captured_at)::DATE AS capture_month,
        CASE
            WHEN lag(captured_at) OVER record IS NULL THEN 'insert'
            WHEN lag(captured_at) OVER record = captured_at THEN 'repeat'
            WHEN lag(state) OVER record IS NOT DISTINCT FROM state THEN 'unchanged'
            ELSE 'update'
        END AS kind
    FROM captures
    WINDOW record AS (PARTITION BY table_name, id ORDER BY captured_at)
)
SELECT table_name, capture_month, count(*) AS row_count, count(*) FILTER (kind = 'insert') AS inserts,
    count(*) FILTER (kind = 'update') AS updates, count(*) FILTER (kind = 'unchanged') AS unchanged,
    count(*) FILTER (kind = 'repeat') AS repeats
FROM kinds
GROUP BY ALL
