-- uses: labelled_sales
WITH daily AS (
    SELECT type_code, order_date::DATE AS sale_day, sum(quantity) AS sold FROM labelled_sales GROUP BY ALL
), days AS (
    SELECT type_code, unnest(generate_series(DATE '2020-01-01', DATE '2021-12-31', INTERVAL 1 DAY))::DATE AS order_day
    FROM (SELECT DISTINCT type_code FROM daily)
)
SELECT type_code, order_day,
    sum(if(sale_day = order_day, sold, 0))::BIGINT AS units,
    sum(if(order_day - sale_day BETWEEN 0 AND 6, sold, 0))::BIGINT AS units_7d,
    sum(if(order_day - sale_day BETWEEN 0 AND 27, sold, 0))::BIGINT AS units_28d,
    sum(if(sale_day <= order_day AND year(sale_day) = year(order_day), sold, 0))::BIGINT AS units_ytd
FROM days JOIN daily USING (type_code)
GROUP BY ALL
