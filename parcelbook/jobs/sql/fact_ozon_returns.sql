-- uses: stage_ozon_order, stage_ozon_order_position, stage_ozon_order_return
WITH returned AS (
    SELECT order_number, posting_number, from_d AS order_date, to_d AS end_date, 16::BIGINT AS type_id, customer_id,
        good_id AS position_id, l.total_price AS price, sale_price, r.market_price, count(*)::INT AS quantity,
        h.update_date, max(return_id) AS return_id
    FROM stage_ozon_order_return r
    JOIN stage_ozon_order_position l USING (order_id, good_id)
    JOIN stage_ozon_order h ON h.id = order_id
    WHERE l.total_price > 0
    GROUP BY ALL
), keyed AS (
    SELECT ('0x' || left(md5(
        length(order_number) || ':' || order_number || length(posting_number) || ':' || posting_number
        || length(position_id::VARCHAR) || ':' || position_id || length(return_id) || ':' || return_id
    ), 16))::UBIGINT::VARCHAR AS id, * EXCLUDE (return_id)
    FROM returned
)
SELECT * FROM keyed
WHERE id IS NOT NULL AND market_price IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY order_number DESC, posting_number DESC, order_date DESC, end_date DESC NULLS LAST,
        type_id DESC, customer_id DESC, position_id DESC, price DESC, sale_price DESC, market_price DESC, quantity DESC
) = 1
