-- uses: current_headers, current_lines, current_ozon_order_return
WITH children AS (
    SELECT marketplace, lower(marketplace) || '_order_position' AS table_name, id, order_id, good_id FROM current_lines
    UNION ALL
    SELECT 'OZON', 'ozon_order_return', id, order_id, good_id FROM current_ozon_order_return
), checked AS (
    SELECT * EXCLUDE (marketplace),
        CASE
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN NOT EXISTS (FROM current_headers h WHERE h.marketplace = c.marketplace AND h.id = c.order_id)
                THEN 'no_header'
            WHEN table_name = 'ozon_order_return' AND NOT EXISTS (
                FROM current_ozon_order_position l WHERE l.order_id = c.order_id AND l.good_id = c.good_id
            ) THEN 'no_line'
        END AS problem
    FROM children c
)
FROM checked WHERE problem IS NOT NULL
