-- Taxes are summed in whole thousandths.
-- uses: sales_header, held_lines, payment_totals
WITH rates AS (SELECT unnest([19, 20]) AS rate),
lines AS (
    SELECT *, CASE WHEN amount = discountamount THEN 1 ELSE amount - discountamount END AS gross
    FROM held_lines WHERE documenttype = 'sale' AND item IS NOT NULL AND description IS NOT NULL AND z IS NOT NULL
),
taxes AS (
    SELECT rate, localid,
           round_even(grossamounttotal * 1000 - round_even(grossamounttotal * 100000 / (100 + rate), 0)::BIGINT, 0)
               AS header_tax
    FROM sales_header, rates
    UNION ALL BY NAME
    SELECT rate, localid,
           sum(round_even(gross * 1000 - round_even(gross * 100000 / (100 + rate), 0)::BIGINT, 0)) AS detail_tax,
           sum(round_even(discountamount * 10000 * rate / (1000 + 10 * rate), 0)) AS discount_tax
    FROM lines, rates
    GROUP BY rate, localid, ck, item, description, invoicetype
    HAVING round_even(sum(umquantity) * 1000, 0) <> 0
    UNION ALL BY NAME
    SELECT rate, localid, round_even(grossamount * 10000 * rate / (1000 + 10 * rate), 0) AS payment_tax
    FROM payment_totals, rates
)
SELECT (rate * 0.01)::DECIMAL(3,2) AS vat_rate, localid,
       (coalesce(sum(COLUMNS('.*_tax')), 0)::BIGINT * 0.001)::DECIMAL(38,4) AS '\0'
FROM taxes
GROUP BY rate, localid
