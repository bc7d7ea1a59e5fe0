-- uses: marking_changes
SELECT * EXCLUDE (fetched_at, response_id, place), TIMESTAMP '2022-01-01' AS update_date
FROM marking_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
