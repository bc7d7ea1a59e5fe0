-- uses: current_headers, current_lines, current_ozon_order_return
SELECT * FROM (
    SELECT lower(marketplace) || '_order' AS table_name, id, captured_at, concat_ws(',',
        if(order_number IS NULL, 'order_number', NULL),
        if(from_d IS NULL, 'from_d', NULL),
        if(total_price IS NULL, 'total_price', NULL),
        if(posting_number IS NULL, 'posting_number', NULL)) AS missing
    FROM current_headers
    UNION ALL
    SELECT lower(marketplace) || '_order_position', id, captured_at, concat_ws(',',
        if(good_id IS NULL, 'good_id', NULL),
        if(total_price IS NULL, 'total_price', NULL),
        if(market_price IS NULL, 'market_price', NULL),
        if(order_id IS NULL, 'order_id', NULL),
        if(quantity IS NULL, 'quantity', NULL))
    FROM current_lines
    UNION ALL
    SELECT 'ozon_order_return', id, captured_at, concat_ws(',',
        if(good_id IS NULL, 'good_id', NULL),
        if(market_price IS NULL, 'market_price', NULL),
        if(order_id IS NULL, 'order_id', NULL),
        if(return_id IS NULL, 'return_id', NULL))
    FROM current_ozon_order_return
)
WHERE missing <> ''
