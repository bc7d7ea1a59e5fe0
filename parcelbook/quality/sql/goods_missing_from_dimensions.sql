-- uses: fact_orders, dim_marking, dim_position
SELECT position_id,
    EXISTS (FROM dim_marking m WHERE m.id = position_id) AS has_marking,
    EXISTS (FROM dim_position p WHERE p.good_id = position_id) AS has_position,
    count(*) AS fact_rows, min(order_date) AS first_order, max(order_date) AS last_order
FROM fact_orders
GROUP BY position_id
HAVING NOT (has_marking AND has_position)
