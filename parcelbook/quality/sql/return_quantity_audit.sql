-- uses: stage_ozon_order_position, stage_ozon_order_return
WITH returned AS (
    SELECT order_id, good_id, count(*) AS return_records, sum(coalesce(quantity, 0))::BIGINT AS returned_units
    FROM stage_ozon_order_return
    WHERE good_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT r.*, count(l.id) AS line_count, sum(coalesce(l.quantity, 0))::BIGINT AS ordered_units
    FROM returned r
    LEFT JOIN stage_ozon_order_position l ON l.order_id = r.order_id AND l.good_id = r.good_id AND l.total_price > 0
    GROUP BY ALL
)
SELECT *, return_records * line_count AS joined_rows, joined_rows <> returned_units AS miscounted,
    returned_units > ordered_units AS over_returned
FROM compared
