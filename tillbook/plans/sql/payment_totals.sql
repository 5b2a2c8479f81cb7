-- uses: keyed_closures, held_tickets
WITH sums AS (
    SELECT ck, m.id AS paymentid, m.name, cardtypespdh4, invoicetype, sum(amount) AS gross
    FROM held_tickets
    JOIN payments USING (localid, pos, ticketnumber, opendate)
    JOIN paymentmodes m ON m.id = paymentmode
    WHERE documenttype = 'sale' AND m.id <> 40
    GROUP BY ALL
)
SELECT c.* EXCLUDE (ck), paymentid, name, coalesce(cardtypespdh4, '') AS cardtype, invoicetype,
       gross::DECIMAL(19,4) AS grossamount,
       (round_even(gross * 190000 / 1190, 0)::BIGINT * 0.001)::DECIMAL(19,4) AS taxamount,
       (round_even((gross - taxamount) * 1000, 0)::BIGINT * 0.001)::DECIMAL(19,4) AS netamount,
       '0' AS sendstate, '0' AS sendresponse
FROM keyed_closures c JOIN sums USING (ck)
WHERE gross > 0
