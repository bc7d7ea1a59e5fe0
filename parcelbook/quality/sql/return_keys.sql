-- uses: current_ozon_order, current_ozon_order_return
SELECT DISTINCT order_number, posting_number, good_id, return_id,
    ('0x' || left(md5(
        length(order_number) || ':' || order_number || length(posting_number) || ':' || posting_number
        || length(good_id::VARCHAR) || ':' || good_id || length(return_id) || ':' || return_id
    ), 16))::UBIGINT::VARCHAR AS id
FROM current_ozon_order_return r
JOIN current_ozon_order h ON h.id = r.order_id
