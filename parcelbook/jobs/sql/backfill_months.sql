-- uses: replayed_wb_order, stage_wb_order
SELECT * FROM (
    FROM replayed_wb_order
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2022-01-02' AS update_date)
    FROM stage_wb_order
    WHERE from_d >= '2021-02-01' AND from_d < '2021-06-01'
)
QUALIFY update_date = max(update_date) OVER (PARTITION BY id)
