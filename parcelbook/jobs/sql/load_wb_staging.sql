-- uses: replayed_wb_order, replayed_wb_order_position
SELECT * FROM (
    SELECT 'wb_order' AS table_name, id, id AS order_id, wb_customer_status AS status, total_price AS price, update_date
    FROM replayed_wb_order
    UNION ALL
    SELECT 'wb_order_position', id, order_id, NULL, sale_price, update_date FROM replayed_wb_order_position
)
QUALIFY update_date = max(update_date) OVER (PARTITION BY table_name, id)
