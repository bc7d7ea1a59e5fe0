-- uses: fact_orders
SELECT *, date_trunc('month', order_date)::DATE AS order_month
FROM fact_orders
WHERE type_id IN (1, 2, 15)
