-- uses: sold_rows
WITH sales AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM sold_rows WHERE customer_id <> -1
), cohorts AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
        count(DISTINCT customer_id) AS customers, sum(sale_price) AS amount
    FROM sales
    GROUP BY ALL
)
SELECT later.*, later.customers / origin.customers AS retention
FROM cohorts later JOIN cohorts origin ON origin.cohort_month = later.cohort_month AND origin.months_since = 0
