-- uses: position_changes, marking_changes
SELECT feed, id, response_id, last_date AS staged_date, max(last_date) OVER (PARTITION BY feed, id) AS newest_date
FROM (
    SELECT 'positions' AS feed, * FROM position_changes
    UNION ALL BY NAME
    SELECT 'markings' AS feed, * FROM marking_changes
)
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
    AND staged_date < newest_date
