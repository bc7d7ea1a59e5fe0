-- uses: stage_ozon_order, stage_ozon_order_position, dim_order_type
WITH sales AS (
    SELECT order_number, posting_number, from_d AS order_date, to_d AS end_date, coalesce(t.id, 0) AS type_id,
        customer_id,
        good_id AS position_id, l.total_price AS price, sale_price, market_price, quantity, h.update_date
    FROM stage_ozon_order h
    JOIN stage_ozon_order_position l ON l.order_id = h.id AND l.total_price > 0
    LEFT JOIN dim_order_type t ON status_name = ozon_status AND src = 'OZON'
    WHERE ozon_status <> 'cancelled'
), keyed AS (
    SELECT ('0x' || left(md5(
        length(order_number) || ':' || order_number || length(posting_number) || ':' || posting_number
        || length(position_id::VARCHAR) || ':' || position_id
    ), 16))::UBIGINT::VARCHAR AS id, *
    FROM sales
)
SELECT * FROM keyed
WHERE id IS NOT NULL AND market_price IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY order_number DESC, posting_number DESC, order_date DESC, end_date DESC NULLS LAST,
        type_id DESC, customer_id DESC, position_id DESC, price DESC, sale_price DESC, market_price DESC, quantity DESC
) = 1
