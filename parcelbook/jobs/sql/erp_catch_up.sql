-- uses: position_changes, marking_changes, monthly_runs
WITH sent AS (
    SELECT 'position' AS kind, * FROM position_changes
    UNION ALL BY NAME
    SELECT 'marking' AS kind, * FROM marking_changes
), staged AS (
    SELECT *, min(load_time) OVER (PARTITION BY kind, response_id) AS taken_at
    FROM sent JOIN monthly_runs ON fetched_at < sees_before
    QUALIFY row_number() OVER (
        PARTITION BY kind, id, load_time ORDER BY fetched_at DESC, response_id DESC, place DESC
    ) = 1
), written AS (
    SELECT 'erp_' || kind AS table_name, taken_at AS update_date, * FROM staged
    UNION ALL
    SELECT kind, load_time, * FROM staged WHERE last_date >= since
)
SELECT table_name, id, good_id, quantity, total_price, weight, type_name, type_code, country, season, color,
    create_date, last_date, update_date
FROM written
QUALIFY load_time = max(load_time) OVER (PARTITION BY table_name, id)
