-- uses: monthly_warehouse_run, fact_orders
WITH compared AS (
    SELECT id, CASE WHEN s.id IS NULL THEN 'missing' WHEN r.id IS NULL THEN 'stale' ELSE 'changed' END AS difference,
        concat_ws(',',
            if(s.order_number IS DISTINCT FROM r.order_number, 'order_number', NULL),
            if(s.posting_number IS DISTINCT FROM r.posting_number, 'posting_number', NULL),
            if(s.order_date IS DISTINCT FROM r.order_date, 'order_date', NULL),
            if(s.end_date IS DISTINCT FROM r.end_date, 'end_date', NULL),
            if(s.type_id IS DISTINCT FROM r.type_id, 'type_id', NULL),
            if(s.customer_id IS DISTINCT FROM r.customer_id, 'customer_id', NULL),
            if(s.position_id IS DISTINCT FROM r.position_id, 'position_id', NULL),
            if(s.price IS DISTINCT FROM r.price, 'price', NULL),
            if(s.sale_price IS DISTINCT FROM r.sale_price, 'sale_price', NULL),
            if(s.market_price IS DISTINCT FROM r.market_price, 'market_price', NULL),
            if(s.quantity IS DISTINCT FROM r.quantity, 'quantity', NULL)
        ) AS differing,
        s.type_id AS stored_type_id, r.type_id AS rebuilt_type_id
    FROM monthly_warehouse_run s FULL JOIN fact_orders r USING (id)
)
SELECT id, difference, if(difference = 'changed', differing, NULL) AS changed_columns, stored_type_id, rebuilt_type_id
FROM compared
WHERE differing <> ''
