-- uses: current_ozon_order
SELECT id, order_number, date_trunc('second', from_d) AS from_d, date_trunc('second', to_d) AS to_d,
    total_price::FLOAT AS total_price, ozon_status,
    coalesce(customer_id, -1) AS customer_id, posting_number, TIMESTAMP '2022-01-01' AS update_date
FROM current_ozon_order
WHERE from_d >= '2020-01-01' AND order_number IS NOT NULL AND total_price IS NOT NULL AND posting_number IS NOT NULL
