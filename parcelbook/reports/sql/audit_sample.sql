-- uses: fact_orders
SELECT id, date_trunc('month', order_date)::DATE AS order_month, type_id, order_number, posting_number, position_id,
    sale_price, count(*) OVER stratum / least(count(*) OVER stratum, 20) AS sample_weight
FROM fact_orders
WINDOW stratum AS (PARTITION BY order_month, type_id)
QUALIFY row_number() OVER (stratum ORDER BY id::UBIGINT) <= 20
