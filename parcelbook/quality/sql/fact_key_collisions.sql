-- uses: line_fates, sale_keys, fact_orders
SELECT k.id, count(*) AS line_count, count(DISTINCT (marketplace, order_id)) AS header_count,
    count(DISTINCT marketplace)::INT AS marketplace_count, sum(l.quantity)::BIGINT AS line_units,
    max(f.quantity)::BIGINT AS kept_units, line_units - kept_units AS lost_units
FROM line_fates l
JOIN sale_keys k USING (order_number, posting_number, good_id)
JOIN fact_orders f ON f.id = k.id
WHERE fate = 'accepted'
GROUP BY k.id
HAVING count(*) > 1
