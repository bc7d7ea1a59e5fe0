-- uses: position_elements, marking_elements
WITH responses AS (
    SELECT feed, response_id, body, if(json_valid(body), json_type(body), NULL) AS kind
    FROM (SELECT 'positions' AS feed, * FROM erp_position_feed UNION ALL SELECT 'markings', * FROM erp_marking_feed)
), counted AS (
    SELECT feed, response_id, count(*) AS elements, count(*) FILTER (NOT sound) AS faulty,
        min(place + 1) FILTER (NOT sound) AS first_bad
    FROM (
        SELECT 'positions' AS feed, response_id, place, sound FROM position_elements
        UNION ALL
        SELECT 'markings', response_id, place, sound FROM marking_elements
    )
    GROUP BY ALL
)
SELECT feed, response_id,
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN kind IS NULL THEN 'invalid_json'
        WHEN kind <> 'ARRAY' THEN 'not_array'
        WHEN elements IS NULL THEN 'empty'
        WHEN faulty > 0 THEN 'bad_element'
        ELSE 'accepted'
    END AS outcome,
    if(kind = 'ARRAY', coalesce(elements, 0), NULL)::INT AS element_count,
    if(kind = 'ARRAY', coalesce(faulty, 0), NULL)::INT AS bad_count,
    first_bad
FROM responses LEFT JOIN counted USING (feed, response_id)
