-- uses: marking_changes
WITH versions AS (
    SELECT *, json_array(weight, type_name, type_code, country, season, color) AS card
    FROM marking_changes
    QUALIFY row_number() OVER (PARTITION BY id, last_date ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
), starts AS (
    SELECT * FROM versions
    QUALIFY card IS DISTINCT FROM lag(card) OVER (PARTITION BY id ORDER BY last_date)
)
SELECT id, weight, type_name, type_code, country, season, color, last_date AS valid_from,
    lead(last_date) OVER (PARTITION BY id ORDER BY last_date) AS valid_to
FROM starts
