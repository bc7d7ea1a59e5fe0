-- uses: current_headers, current_lines, dim_order_type
SELECT l.*, order_number, posting_number,
    CASE
        WHEN h.id IS NULL THEN 'orphan'
        WHEN from_d < '2020-01-01' THEN 'before_cursor'
        WHEN order_number IS NULL OR from_d IS NULL OR h.total_price IS NULL OR posting_number IS NULL THEN 'bad_header'
        WHEN l.total_price IS NULL OR l.total_price::FLOAT <= 0 THEN 'no_price'
        WHEN l.marketplace = 'OZON' AND (h.status_name IS NULL OR h.status_name = 'cancelled') THEN 'status'
        WHEN l.marketplace = 'WB' AND NOT EXISTS (
            FROM dim_order_type t WHERE t.status_name = h.status_name AND t.customer_status = h.customer_status
        ) THEN 'status'
        WHEN good_id IS NULL OR market_price IS NULL OR quantity IS NULL THEN 'bad_line'
        ELSE 'accepted'
    END AS fate
FROM current_lines l
LEFT JOIN current_headers h ON h.marketplace = l.marketplace AND h.id = l.order_id
