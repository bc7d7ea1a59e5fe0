-- uses: sold_rows, dim_marking
SELECT s.*, coalesce(type_name, '-1') AS type_name, coalesce(type_code, '-1') AS type_code,
    coalesce(season, '-1') AS season, coalesce(country, '-1') AS country
FROM sold_rows s LEFT JOIN dim_marking m ON m.id = s.position_id
