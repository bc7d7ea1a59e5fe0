-- uses: stage_wb_order_position, stage_ozon_order_position
SELECT marketplace, id AS line_id, good_id, total_price::DOUBLE / quantity AS unit_price,
    quantile_disc(unit_price, 0.5) OVER good AS median_price
FROM (
    SELECT 'WB' AS marketplace, * FROM stage_wb_order_position
    UNION ALL
    SELECT 'OZON', * FROM stage_ozon_order_position
)
WHERE good_id IS NOT NULL AND total_price > 0 AND quantity > 0
WINDOW good AS (PARTITION BY good_id)
QUALIFY count(*) OVER good >= 5 AND unit_price >= 20 * median_price
