-- uses: sold_rows, dim_position
SELECT good_id, sum(stocked)::BIGINT AS stock_units, sum(sold)::BIGINT AS sold_units,
    if(sold_units > 0, greatest(90 * stock_units / sold_units, 0), NULL) AS days_of_cover
FROM (
    SELECT good_id, quantity AS stocked, 0 AS sold FROM dim_position WHERE good_id IS NOT NULL
    UNION ALL
    SELECT position_id, 0, quantity FROM sold_rows WHERE order_date::DATE BETWEEN '2021-10-03' AND '2021-12-31'
)
GROUP BY good_id
