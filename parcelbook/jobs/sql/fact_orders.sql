-- uses: fact_wb_orders, fact_ozon_orders
SELECT * FROM (FROM fact_wb_orders UNION ALL FROM fact_ozon_orders)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY order_number DESC, posting_number DESC, order_date DESC, end_date DESC NULLS LAST,
        type_id DESC, customer_id DESC, position_id DESC, price DESC, sale_price DESC, market_price DESC, quantity DESC
) = 1
