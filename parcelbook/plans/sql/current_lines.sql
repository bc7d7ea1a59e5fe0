-- uses: current_wb_order_position, current_ozon_order_position
SELECT 'WB' AS marketplace, * FROM current_wb_order_position
UNION ALL
SELECT 'OZON', * FROM current_ozon_order_position
