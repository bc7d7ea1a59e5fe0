-- uses: sold_rows
WITH prices AS (
    SELECT position_id, order_month, type_id = 15 AS on_ozon, sum(sale_price) / sum(quantity) AS unit_price,
        sum(sale_price) / sum(price) AS paid_share
    FROM sold_rows
    WHERE quantity > 0 AND sale_price > 0
    GROUP BY ALL
)
SELECT position_id, order_month, wb.unit_price AS wb_unit_price, ozon.unit_price AS ozon_unit_price,
    wb.paid_share AS wb_paid_share, ozon.paid_share AS ozon_paid_share, ozon.unit_price / wb.unit_price AS price_ratio
FROM prices wb JOIN prices ozon USING (position_id, order_month)
WHERE ozon.on_ozon AND NOT wb.on_ozon
