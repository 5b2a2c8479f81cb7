-- uses: keyed_closures, held_lines
WITH valued AS (
    SELECT *, CASE WHEN amount = discountamount THEN 1 ELSE amount - discountamount END AS gross,
           round_even(gross * 100000 / 119, 0)::BIGINT * 0.001 AS net,
           round_even((gross - net) * 1000, 0)::BIGINT * 0.001 AS tax,
           round_even(discountamount * 190000 / 1190, 0)::BIGINT * 0.001 AS discount_tax,
           round_even((discountamount - discount_tax) * 1000, 0)::BIGINT * 0.001 AS discount_net
    FROM held_lines
    WHERE documenttype = 'sale' AND item IS NOT NULL AND description IS NOT NULL AND z IS NOT NULL
),
sums AS (
    SELECT ck, item, description, invoicetype, sum(umquantity) AS umquantity,
           sum(discountamount) AS discountamount, sum(gross) AS grossamount, sum(tax) AS taxamount,
           sum(net) AS netamount, sum(discount_tax) AS discounttaxamount, sum(discount_net) AS discountnetamount
    FROM valued GROUP BY ALL
),
rounded AS (
    SELECT ck, item, description, invoicetype,
           (round_even(coalesce(COLUMNS('.*(quantity|amount)'), 0) * 1000, 0)::BIGINT * 0.001)::DECIMAL(19,4) AS '\0'
    FROM sums
)
SELECT * EXCLUDE (ck) FROM keyed_closures JOIN rounded USING (ck) WHERE umquantity <> 0
