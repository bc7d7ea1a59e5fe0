-- uses: sold_rows
WITH customers AS (
    SELECT customer_id, (DATE '2022-01-01' - max(order_date)::DATE)::INT AS recency_days,
        count(DISTINCT order_number) AS order_count, sum(floor(sale_price)::BIGINT)::BIGINT AS spend
    FROM sold_rows
    WHERE customer_id <> -1
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
