-- uses: keyed_closures, held_lines
WITH priced AS (
    SELECT ck, item, description, idmeasure, descripcion, decimals, unitamount,
           round_even(unitamount * 100000 / 119, 0)::BIGINT * 0.001 AS netunitamount,
           round_even((unitamount - netunitamount) * 1000, 0)::BIGINT * 0.001 AS taxunitamount,
           discountamount
    FROM held_lines
    WHERE documenttype = 'sale' AND item IS NOT NULL AND description IS NOT NULL AND z IS NOT NULL
      AND descripcion IS NOT NULL AND decimals IS NOT NULL
),
thousandths AS (
    SELECT ck, item, description, idmeasure, descripcion, decimals,
           (sum(COLUMNS('.*amount')) * 10000)::BIGINT / (10 * count(COLUMNS('.*amount'))) AS '\0'
    FROM priced GROUP BY ck, item, description, idmeasure, descripcion, decimals
)
SELECT c.* EXCLUDE (ck), item, description, idmeasure, descripcion, decimals,
       (round_even(COLUMNS('.*amount'), 0)::BIGINT * 0.001)::DECIMAL(19,4) AS '\0'
FROM keyed_closures c JOIN thousandths USING (ck)
