-- Every element of every array body, typed, and whether it is sound.
WITH elements AS (
    SELECT fetched_at, response_id, item.key::INT AS place, item.value AS e
    FROM erp_marking_feed,
        json_each(CASE WHEN NOT json_valid(body) THEN '[]' WHEN json_type(body) = 'ARRAY' THEN body ELSE '[]' END) item
), typed AS (
    SELECT
        CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(e ->> '$.id' AS BIGINT) END AS id,
        CASE WHEN json_type(e, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(e ->> '$.weight' AS DOUBLE)::FLOAT END AS weight,
        CASE WHEN json_type(e, '$.typeName') = 'VARCHAR' THEN e ->> '$.typeName' END AS type_name,
        CASE WHEN json_type(e, '$.typeCode') = 'VARCHAR' THEN e ->> '$.typeCode' END AS type_code,
        CASE json_type(e, '$.country') WHEN 'VARCHAR' THEN e ->> '$.country' WHEN 'NULL' THEN '-1' END AS country,
        CASE json_type(e, '$.season') WHEN 'VARCHAR' THEN e ->> '$.season' WHEN 'NULL' THEN '-1' END AS season,
        CASE json_type(e, '$.color') WHEN 'VARCHAR' THEN e ->> '$.color' WHEN 'NULL' THEN '-1' END AS color,
        try_strptime(e ->> '$.createdDate', '%Y-%m-%d %H:%M:%S') AS create_date,
        try_strptime(e ->> '$.updatedDate', '%Y-%m-%d %H:%M:%S') AS last_date,
        *
    FROM elements
)
SELECT * EXCLUDE (e), coalesce(
    id IS NOT NULL AND create_date IS NOT NULL AND last_date IS NOT NULL
    AND (type_name || type_code || country || season || color) IS NOT NULL
    AND (weight IS NOT NULL OR json_type(e, '$.weight') = 'NULL'),
    false
) AS sound
FROM typed
