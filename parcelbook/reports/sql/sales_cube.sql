-- uses: labelled_sales
SELECT type_name, season, country, count(*) AS sold_rows, sum(quantity)::BIGINT AS units, sum(sale_price) AS amount,
    count(DISTINCT nullif(customer_id, -1)) AS customers
FROM labelled_sales
GROUP BY CUBE (type_name, season, country)
HAVING count(*) > 0
