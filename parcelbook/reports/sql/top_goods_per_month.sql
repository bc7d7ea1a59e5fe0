-- uses: sold_rows
WITH ranked AS (
    SELECT order_month,
        (row_number() OVER (PARTITION BY order_month ORDER BY sum(quantity) DESC, position_id))::INT AS place,
        position_id, sum(quantity)::BIGINT AS units, sum(sale_price) AS amount
    FROM sold_rows
    GROUP BY order_month, position_id
)
SELECT this.*, earlier.place AS previous_place
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.position_id = this.position_id AND earlier.order_month = this.order_month - INTERVAL 1 MONTH
WHERE this.place <= 10
