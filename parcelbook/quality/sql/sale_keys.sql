-- uses: current_headers, current_lines
SELECT DISTINCT order_number, posting_number, good_id,
    ('0x' || left(md5(
        length(order_number) || ':' || order_number || length(posting_number) || ':' || posting_number
        || length(good_id::VARCHAR) || ':' || good_id
    ), 16))::UBIGINT::VARCHAR AS id
FROM current_lines l
JOIN current_headers h ON h.marketplace = l.marketplace AND h.id = l.order_id
