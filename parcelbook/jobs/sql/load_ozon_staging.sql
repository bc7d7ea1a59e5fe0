-- uses: replayed_ozon_order, replayed_ozon_order_position, replayed_ozon_order_return
SELECT * FROM (
    SELECT 'ozon_order' AS table_name, id, id AS order_id, ozon_status AS status, total_price AS price, update_date
    FROM replayed_ozon_order
    UNION ALL
    SELECT 'ozon_order_position', id, order_id, NULL, sale_price, update_date FROM replayed_ozon_order_position
    UNION ALL
    SELECT 'ozon_order_return', id, order_id, NULL, market_price, update_date FROM replayed_ozon_order_return
)
QUALIFY update_date = max(update_date) OVER (PARTITION BY table_name, id)
