-- uses: staged_headers
WITH days AS (
    SELECT unnest(['WB', 'OZON']) AS marketplace, midnight::DATE AS backlog_day
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2021-12-31', INTERVAL 1 DAY) calendar(midnight)
), spans AS (
    SELECT marketplace, from_d::DATE AS first_day, to_d::DATE AS last_day
    FROM staged_headers
    WHERE to_d IS NULL OR to_d >= from_d
)
SELECT marketplace, backlog_day,
    count(*) FILTER (first_day = backlog_day) AS opened,
    count(*) FILTER (last_day = backlog_day) AS closed,
    count(*) FILTER (first_day <= backlog_day AND (last_day IS NULL OR last_day > backlog_day)) AS still_open
FROM days LEFT JOIN spans USING (marketplace)
GROUP BY ALL
