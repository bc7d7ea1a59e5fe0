-- uses: goods_bought_together, basket_contents
WITH RECURSIVE links AS (
    SELECT unnest([good_a, good_b]) AS good, unnest([good_b, good_a]) AS neighbour
    FROM goods_bought_together
    WHERE 20 * together >= greatest(baskets_a, baskets_b)
), reachable(position_id, good) AS (
    SELECT DISTINCT good, good FROM basket_contents
    UNION
    SELECT position_id, neighbour FROM reachable JOIN links USING (good)
)
SELECT position_id, min(good) AS family_id, count(*) AS family_size
FROM reachable
GROUP BY position_id
