-- uses: keyed_closures, held_tickets, held_lines
WITH sales AS (SELECT * FROM held_tickets WHERE documenttype = 'sale' AND invoicetype IN ('TEL', 'ICAE')),
tendered AS (
    SELECT ck, paymentmode, sum(amount) AS amount
    FROM sales JOIN payments USING (localid, pos, ticketnumber, opendate)
    GROUP BY ck, paymentmode, cardtypespdh4, invoicetype
),
figures AS (
    SELECT c.* EXCLUDE (ck),
           (SELECT coalesce(sum(amount), 0) - coalesce(sum(discountamount), 0) FROM held_lines l
            WHERE l.ck = c.ck AND documenttype = 'sale')::DECIMAL(19,4) AS gross,
           (SELECT coalesce(sum(rounded), 0) FROM sales s WHERE s.ck = c.ck)::DECIMAL(19,4) AS rounding,
           (SELECT coalesce(sum(amount), 0) FROM tendered t JOIN paymentmodes m ON m.id = paymentmode
            WHERE t.ck = c.ck AND amount > 0 AND paymentmode <> 40)::DECIMAL(19,4) AS paid,
           (SELECT coalesce(sum(amount), 0) FROM tendered t
            WHERE t.ck = c.ck AND paymentmode = 40)::DECIMAL(19,4) AS excluded
    FROM keyed_closures c
)
SELECT *, (paid + excluded - gross - rounding)::DECIMAL(19,4) AS difference,
       CASE WHEN difference >= 1 THEN 'over' WHEN difference <= -1 THEN 'short' ELSE 'balanced' END AS status
FROM figures
