-- uses: sold_rows
WITH goods AS (
    SELECT position_id, sum(floor(sale_price)::BIGINT)::BIGINT AS revenue
    FROM sold_rows GROUP BY position_id HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM goods
    WINDOW best AS (ORDER BY revenue DESC, position_id)
)
SELECT position_id, revenue, place, so_far / total AS cumulative_share,
    CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
        WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
