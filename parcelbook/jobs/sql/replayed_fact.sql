-- Staging as it stands after each run, the candidates of each run, and each run's winner per id.
-- uses: replayed_wb_order, replayed_wb_order_position, replayed_ozon_order
-- uses: replayed_ozon_order_position, replayed_ozon_order_return, dim_order_type
WITH wb_headers AS (
    SELECT * FROM replayed_wb_order JOIN replayed_runs ON update_date <= load_time
    QUALIFY update_date = max(update_date) OVER (PARTITION BY load_time, id)
), wb_lines AS (
    SELECT * FROM replayed_wb_order_position JOIN replayed_runs ON update_date <= load_time
    QUALIFY update_date = max(update_date) OVER (PARTITION BY load_time, id)
), ozon_headers AS (
    SELECT * FROM replayed_ozon_order JOIN replayed_runs ON update_date <= load_time
    QUALIFY update_date = max(update_date) OVER (PARTITION BY load_time, id)
), ozon_lines AS (
    SELECT * FROM replayed_ozon_order_position JOIN replayed_runs ON update_date <= load_time
    QUALIFY update_date = max(update_date) OVER (PARTITION BY load_time, id)
), ozon_returns AS (
    SELECT * FROM replayed_ozon_order_return JOIN replayed_runs ON update_date <= load_time
    QUALIFY update_date = max(update_date) OVER (PARTITION BY load_time, id)
), candidates AS (
    SELECT order_number, posting_number, from_d AS order_date, to_d AS end_date, t.id AS type_id, customer_id,
        good_id AS position_id, l.total_price AS price, sale_price, market_price, quantity,
        h.load_time AS update_date, '' AS claim
    FROM wb_headers h
    JOIN wb_lines l ON l.order_id = h.id AND l.load_time = h.load_time
    JOIN dim_order_type t ON status_name = wb_status AND customer_status = wb_customer_status
    WHERE from_d >= h.since
    UNION ALL
    SELECT order_number, posting_number, from_d, to_d, coalesce(t.id, 0), customer_id,
        good_id, l.total_price, sale_price, market_price, quantity, h.load_time, ''
    FROM ozon_headers h
    JOIN ozon_lines l ON l.order_id = h.id AND l.load_time = h.load_time
    LEFT JOIN dim_order_type t ON status_name = ozon_status AND src = 'OZON'
    WHERE from_d >= h.since AND ozon_status <> 'cancelled'
    UNION ALL
    SELECT order_number, posting_number, from_d, to_d, 16, customer_id, good_id, l.total_price, sale_price,
        r.market_price, count(*)::INT, h.load_time, length(max(return_id)) || ':' || max(return_id)
    FROM ozon_returns r
    JOIN ozon_lines l USING (order_id, good_id, load_time)
    JOIN ozon_headers h ON h.id = order_id AND h.load_time = r.load_time
    WHERE from_d >= h.since
    GROUP BY ALL
), keyed AS (
    SELECT ('0x' || left(md5(
        length(order_number) || ':' || order_number || length(posting_number) || ':' || posting_number
        || length(position_id::VARCHAR) || ':' || position_id || claim
    ), 16))::UBIGINT::VARCHAR AS id, * EXCLUDE (claim)
    FROM candidates
    WHERE price > 0
)
SELECT * FROM keyed
WHERE id IS NOT NULL AND market_price IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY update_date, id
    ORDER BY order_number DESC, posting_number DESC, order_date DESC, end_date DESC NULLS LAST,
        type_id DESC, customer_id DESC, position_id DESC, price DESC, sale_price DESC, market_price DESC, quantity DESC
) = 1
