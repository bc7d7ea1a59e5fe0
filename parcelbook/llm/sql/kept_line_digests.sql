WITH numbered AS (
    SELECT doc_id, row_number() OVER () AS row_id, dense_rank() OVER (ORDER BY doc_id, text) AS document,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, row_id, document, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM numbered)),
judged AS (SELECT *, line_key <> '' AND count(DISTINCT document) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
