-- uses: basket_contents
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY good) AS baskets FROM basket_contents
)
SELECT a.good AS good_a, b.good AS good_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b,
    together * (SELECT max(basket) FROM basket_contents) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.good < b.good
GROUP BY a.good, b.good, a.baskets, b.baskets
HAVING together >= 3
