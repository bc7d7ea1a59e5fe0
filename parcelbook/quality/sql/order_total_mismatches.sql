-- uses: current_headers, current_lines
SELECT h.marketplace, h.id AS order_id, h.total_price AS header_total, count(l.id) AS line_count,
    sum(coalesce(l.total_price, 0)) AS line_total
FROM current_headers h
LEFT JOIN current_lines l ON l.marketplace = h.marketplace AND l.order_id = h.id
GROUP BY h.marketplace, h.id, h.total_price
HAVING abs(header_total - line_total) > 0.005
