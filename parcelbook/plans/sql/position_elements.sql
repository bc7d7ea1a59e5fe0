-- Every element of every array body, typed, and whether it is sound.
WITH elements AS (
    SELECT fetched_at, response_id, item.key::INT AS place, item.value AS e
    FROM erp_position_feed,
        json_each(CASE WHEN NOT json_valid(body) THEN '[]' WHEN json_type(body) = 'ARRAY' THEN body ELSE '[]' END) item
), typed AS (
    SELECT
        CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(e ->> '$.id' AS BIGINT) END AS id,
        CASE WHEN json_type(e, '$.goodId') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(e ->> '$.goodId' AS BIGINT) END AS good_id,
        CASE WHEN json_type(e, '$.count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(e ->> '$.count' AS INT) END AS quantity,
        CASE WHEN json_type(e, '$.totalPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(e ->> '$.totalPrice' AS DOUBLE)::FLOAT END AS total_price,
        try_strptime(e ->> '$.lastDate', '%Y-%m-%d %H:%M:%S') AS last_date,
        *
    FROM elements
)
SELECT * EXCLUDE (e), coalesce(
    id IS NOT NULL AND quantity IS NOT NULL AND last_date IS NOT NULL
    AND (good_id IS NOT NULL OR json_type(e, '$.goodId') = 'NULL')
    AND (total_price IS NOT NULL OR json_type(e, '$.totalPrice') = 'NULL'),
    false
) AS sound
FROM typed
