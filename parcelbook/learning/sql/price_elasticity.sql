-- uses: sold_rows
WITH months AS (
    SELECT position_id, sum(quantity) AS units, sum(sale_price) / sum(quantity) AS unit_price
    FROM sold_rows
    WHERE quantity > 0 AND sale_price > 0
    GROUP BY position_id, order_month
), fits AS (
    SELECT position_id, count(*)::INT AS month_count, regr_slope(ln(units), ln(unit_price)) AS slope,
        regr_intercept(ln(units), ln(unit_price)) AS height
    FROM months
    GROUP BY position_id
    HAVING count(*) >= 6 AND max(unit_price) > 1.01 * min(unit_price)
)
SELECT position_id, month_count, if(abs(slope) < 1e-6, 0, slope) AS elasticity,
    if(abs(height) < 1e-6, 0, height) AS intercept
FROM fits
