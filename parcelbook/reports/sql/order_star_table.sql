-- uses: fact_orders, dim_order_type, dim_marking, dim_position
SELECT f.id, order_date, type_id, customer_id, position_id, sale_price, quantity, status_name, customer_status, src,
    type_name, type_code, country, season, color, weight,
    (SELECT sum(p.quantity)::BIGINT FROM dim_position p WHERE p.good_id = f.position_id) AS stock_units
FROM fact_orders f
LEFT JOIN dim_order_type t ON t.id = f.type_id
LEFT JOIN dim_marking m ON m.id = f.position_id
