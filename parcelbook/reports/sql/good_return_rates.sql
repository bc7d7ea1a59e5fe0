-- uses: fact_ozon_orders
WITH deliveries AS (
    SELECT position_id, sale_price, EXISTS (
        FROM fact_ozon_orders r
        WHERE r.type_id = 16 AND r.order_number = d.order_number AND r.posting_number = d.posting_number
            AND r.position_id = d.position_id
    ) AS came_back
    FROM fact_ozon_orders d
    WHERE type_id = 15
)
SELECT position_id, count(*) AS delivered_rows, count(*) FILTER (came_back) AS returned_rows,
    returned_rows / delivered_rows AS return_rate, sum(if(came_back, sale_price, 0)) AS returned_amount
FROM deliveries
GROUP BY position_id
