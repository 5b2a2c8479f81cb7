-- uses: basket_items
WITH RECURSIVE sized AS (SELECT *, max(basket) OVER () AS basket_count FROM basket_items),
common AS (FROM sized QUALIFY count(*) OVER (PARTITION BY item) >= greatest(5, basket_count / 1000)),
contained AS (
    SELECT basket, basket_count, [item] AS itemset FROM common
    UNION ALL
    SELECT c.basket, c.basket_count, list_append(itemset, item)
    FROM contained c JOIN common m ON m.basket = c.basket AND item > itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY itemset, item) >= greatest(5, c.basket_count / 1000)
)
SELECT itemset, len(itemset)::INT AS item_count, count(*) AS baskets, baskets / basket_count AS support
FROM contained WHERE len(itemset) > 1 GROUP BY itemset, basket_count
