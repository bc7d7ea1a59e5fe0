WITH cells AS (
    SELECT 'wb_order' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM wb_order)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'wb_order_position' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM wb_order_position)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ozon_order' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ozon_order)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ozon_order_position' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ozon_order_position)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ozon_order_return' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ozon_order_return)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT if(column_name LIKE '%price' AND cell = '-0.0', '0.0', cell)) AS distinct_count
FROM cells
GROUP BY ALL
