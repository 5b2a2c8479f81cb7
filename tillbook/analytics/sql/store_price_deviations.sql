-- uses: item_prices
WITH stores AS (
    SELECT date_trunc('week', closed)::DATE AS week_start, item, idmeasure, localid,
           list(unitamount ORDER BY unitamount)[(count(*) + 1) // 2] AS store_price
    FROM item_prices WHERE unitamount > 0 GROUP BY ALL
),
chain AS (
    SELECT week_start, item, idmeasure, list(store_price ORDER BY store_price)[(count(*) + 1) // 2] AS chain_price,
           count(*) AS store_count
    FROM stores GROUP BY ALL
)
SELECT *, store_price::DOUBLE / chain_price AS price_ratio
FROM stores JOIN chain USING (week_start, item, idmeasure)
WHERE store_count >= 3 AND abs(store_price - chain_price) > 0.1 * chain_price
