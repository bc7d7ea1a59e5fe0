-- uses: current_ozon_order, current_ozon_order_position
SELECT c.id, good_id, c.total_price::FLOAT AS total_price, coalesce(sale_price, c.total_price)::FLOAT AS sale_price,
    market_price::FLOAT AS market_price, order_id, currency_code, quantity, TIMESTAMP '2022-01-01' AS update_date
FROM current_ozon_order_position c
JOIN current_ozon_order h ON h.id = c.order_id
WHERE h.from_d >= '2020-01-01'
