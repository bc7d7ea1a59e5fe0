-- uses: order_status_history
SELECT marketplace, a.status_name, a.customer_status,
    b.status_name AS next_status_name, b.customer_status AS next_customer_status,
    count(*) AS moves, avg(date_sub('second', a.valid_from, b.valid_from)) AS mean_seconds
FROM order_status_history a JOIN order_status_history b USING (marketplace, order_id)
WHERE b.period_no = a.period_no + 1
GROUP BY ALL
