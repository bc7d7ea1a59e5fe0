-- uses: sold_rows, position_changes
WITH costs AS (
    SELECT good_id, last_date AS cost_date, total_price::DOUBLE / quantity AS unit_cost
    FROM position_changes
    WHERE quantity > 0 AND total_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY good_id, last_date ORDER BY fetched_at DESC, response_id DESC, place DESC
    ) = 1
)
SELECT id, position_id, order_date, sale_price, cost_date, unit_cost, unit_cost * quantity AS line_cost
FROM sold_rows ASOF LEFT JOIN costs ON position_id = good_id AND order_date >= cost_date
