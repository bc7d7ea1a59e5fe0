-- uses: basket_contents
WITH twos AS (
    SELECT basket, [a.good, b.good] AS members
    FROM basket_contents a JOIN basket_contents b USING (basket)
    WHERE a.good < b.good
    QUALIFY count(*) OVER (PARTITION BY a.good, b.good) >= 5
), threes AS (
    SELECT basket, list_append(twos.members, good) AS members
    FROM twos JOIN basket_contents USING (basket)
    WHERE twos.members[2] < good
    QUALIFY count(*) OVER (PARTITION BY twos.members, good) >= 5
), fours AS (
    SELECT basket, list_append(threes.members, good) AS members
    FROM threes JOIN basket_contents USING (basket)
    WHERE threes.members[3] < good
    QUALIFY count(*) OVER (PARTITION BY threes.members, good) >= 5
)
SELECT array_to_string(members, ',') AS goods, len(members)::INT AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
