-- uses: fact_before_status_edits, fact_orders
WITH batch AS (
    SELECT * EXCLUDE (update_date) FROM fact_orders
    EXCEPT
    SELECT * EXCLUDE (update_date) FROM fact_before_status_edits
)
FROM (FROM fact_before_status_edits UNION ALL SELECT *, TIMESTAMP '2022-01-02' FROM batch)
QUALIFY update_date = max(update_date) OVER (PARTITION BY id)
