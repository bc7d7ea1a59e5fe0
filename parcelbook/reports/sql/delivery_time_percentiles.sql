-- uses: staged_headers
WITH durations AS (
    SELECT marketplace, date_trunc('month', from_d)::DATE AS order_month, count(*) AS order_count,
        list_sort(list(date_diff('second', from_d, to_d))) AS sorted
    FROM staged_headers
    WHERE (buyer_status = 'delivered' OR (marketplace = 'WB' AND buyer_status = 'sold')) AND to_d >= from_d
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), list_avg(sorted) AS mean_seconds,
    sorted[(order_count * 50 + 99) // 100] AS p50_seconds,
    sorted[(order_count * 90 + 99) // 100] AS p90_seconds,
    sorted[(order_count * 99 + 99) // 100] AS p99_seconds
FROM durations
