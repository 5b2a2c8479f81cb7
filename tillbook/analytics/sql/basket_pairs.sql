-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS item_baskets FROM basket_items)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets, a.item_baskets AS baskets_a,
       b.item_baskets AS baskets_b, baskets / baskets_a AS confidence_a, baskets / baskets_b AS confidence_b,
       count(*) * (SELECT max(basket) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY item_a, item_b, baskets_a, baskets_b HAVING baskets >= 5
