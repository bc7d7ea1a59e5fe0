-- What each replayed run writes to the two ERP staging tables.
-- uses: position_changes, marking_changes
WITH sent AS (
    SELECT 'position' AS kind, * FROM position_changes
    UNION ALL BY NAME
    SELECT 'marking' AS kind, * FROM marking_changes
)
SELECT kind, id, last_date, total_price, weight,
    if(fetched_at < '2021-07-01', TIMESTAMP '2021-07-01', TIMESTAMP '2022-01-01') AS update_date
FROM sent
QUALIFY row_number() OVER (
    PARTITION BY kind, id, update_date ORDER BY fetched_at DESC, response_id DESC, place DESC
) = 1
