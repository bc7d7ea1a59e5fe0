-- uses: current_ozon_order, current_ozon_order_return
SELECT c.id, good_id, market_price::FLOAT AS market_price, quantity, order_id, return_id,
    TIMESTAMP '2022-01-01' AS update_date
FROM current_ozon_order_return c
JOIN current_ozon_order h ON h.id = c.order_id
WHERE h.from_d >= '2020-01-01'
