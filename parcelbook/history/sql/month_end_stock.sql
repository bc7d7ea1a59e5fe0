-- uses: position_changes
WITH states AS (
    SELECT first_day::DATE AS stock_month, *
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2021-12-01', INTERVAL 1 MONTH) months(first_day)
    JOIN position_changes ON last_date < first_day + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY first_day, id ORDER BY last_date DESC, fetched_at DESC, response_id DESC, place DESC
    ) = 1
)
SELECT stock_month, good_id, count(*) AS position_count, sum(quantity)::BIGINT AS stock_units,
    sum(coalesce(total_price, 0)) AS stock_value
FROM states
WHERE good_id IS NOT NULL
GROUP BY ALL
