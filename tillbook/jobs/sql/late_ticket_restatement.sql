-- uses: keyed_closures, held_tickets, sales_header
WITH cutoffs AS (
    SELECT ck, (SELECT min(received) FROM pos_totals p
                WHERE subclass = 'postotal' AND (p.localid, p.pos, p.closed) = (c.localid, c.pos, c.closed)) AS cutoff
    FROM keyed_closures c
),
late AS (
    SELECT ck, cutoff, count(*) AS late_rows FROM held_tickets JOIN cutoffs USING (ck)
    WHERE received > cutoff GROUP BY ALL
),
timely_lines AS (
    SELECT ck, localid, pos, ticketnumber, date_trunc('second', opendate) AS second, item,
           sum(signednationalamount) AS amount
    FROM held_tickets JOIN late USING (ck) JOIN ticketitems USING (localid, pos, ticketnumber, opendate)
    WHERE received <= cutoff AND documenttype = 'sale' AND invoicetype IN ('TEL', 'ICAE')
      AND measure IN (SELECT id FROM measure_units)
    GROUP BY ck, localid, pos, ticketnumber, opendate, document, invoicetype, item, description, unitamount, measure
),
timely AS (
    SELECT ck, coalesce(sum(amount), 0) - coalesce(sum(discount), 0) AS gross
    FROM timely_lines
    LEFT JOIN (SELECT localid, pos, ticketnumber, date_trunc('second', opendate) AS second, item,
                      sum(discountamount) AS discount
               FROM discounts GROUP BY ALL) USING (localid, pos, ticketnumber, second, item)
    GROUP BY ALL
)
SELECT c.* EXCLUDE (ck), cutoff, late_rows,
       coalesce(gross, 0)::DECIMAL(19,4) AS gross_before, grossamounttotal AS gross_after,
       (round_even(gross_before * 1000 - round_even(gross_before * 100000 / 119, 0)::BIGINT, 0)::BIGINT
        * 0.001)::DECIMAL(19,4) AS tax_before,
       taxamounttotal AS tax_after
FROM keyed_closures c
JOIN late USING (ck)
LEFT JOIN timely USING (ck)
JOIN sales_header h ON (h.id, h.opened, h.closed, h.ticketnumberopened, h.ticketnumberclosed, h.z)::VARCHAR
                     = (c.id, c.opened, c.closed, c.ticketnumberopened, c.ticketnumberclosed, c.z)::VARCHAR
