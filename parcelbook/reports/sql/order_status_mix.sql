-- uses: fact_orders, dim_order_type
WITH parcels AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, type_id, [order_number, posting_number] AS parcel
    FROM fact_orders
), by_type AS (
    SELECT order_month, type_id, count(DISTINCT parcel) AS postings FROM parcels GROUP BY ALL
), by_month AS (
    SELECT order_month, count(DISTINCT parcel) AS month_postings FROM parcels GROUP BY ALL
)
SELECT order_month, type_id, status_name, customer_status, src, postings, postings / month_postings AS posting_share
FROM by_type JOIN by_month USING (order_month) LEFT JOIN dim_order_type ON id = type_id
