-- uses: sold_rows
SELECT DISTINCT dense_rank() OVER (ORDER BY order_number, posting_number) AS basket, position_id AS good
FROM sold_rows
