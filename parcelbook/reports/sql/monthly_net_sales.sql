-- uses: fact_orders
SELECT date_trunc('month', order_date)::DATE AS order_month, if(type_id IN (1, 2), 'WB', 'OZON') AS marketplace,
    count(DISTINCT (order_number, posting_number)) FILTER (type_id <> 16) AS postings,
    sum(if(type_id <> 16, quantity, 0))::BIGINT AS sold_units, sum(if(type_id <> 16, sale_price, 0)) AS sold_amount,
    sum(if(type_id = 16, quantity, 0))::BIGINT AS returned_units,
        sum(if(type_id = 16, sale_price, 0)) AS returned_amount,
    sold_amount - returned_amount AS net_amount
FROM fact_orders
WHERE type_id IN (1, 2, 15, 16)
GROUP BY order_month, marketplace
