-- uses: staged_headers, dim_order_type
SELECT marketplace, status_name, customer_status, count(*) AS order_count, sum(total_price) AS amount,
    min(from_d) AS first_order, max(from_d) AS last_order
FROM staged_headers h
WHERE NOT EXISTS (
    FROM dim_order_type t
    WHERE t.status_name = h.status_name AND if(marketplace = 'WB', t.customer_status = h.customer_status, src = 'OZON')
)
GROUP BY ALL
