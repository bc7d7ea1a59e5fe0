-- uses: line_fates
SELECT marketplace, fate, count(*) AS line_count, sum(coalesce(total_price, 0)) AS amount
FROM line_fates
GROUP BY ALL
