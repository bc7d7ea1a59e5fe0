-- uses: stage_erp_position
SELECT * REPLACE (TIMESTAMP '2022-01-01 01:00:00' AS update_date)
FROM stage_erp_position
WHERE last_date >= '2020-01-01'
