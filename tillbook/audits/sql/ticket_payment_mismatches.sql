-- uses: keyed_tickets
WITH sales AS (
    SELECT localid, pos, ticketnumber, opendate, coalesce(max(rounded), 0) AS rounding
    FROM keyed_tickets WHERE documenttype = 'sale' AND invoicetype IN ('TEL', 'ICAE') GROUP BY ALL
),
figures AS (
    SELECT s.* EXCLUDE (rounding),
           (SELECT coalesce(sum(signednationalamount), 0) FROM ticketitems o
            WHERE o.localid = s.localid AND o.pos = s.pos AND o.ticketnumber = s.ticketnumber
              AND o.opendate = s.opendate)::DECIMAL(19,4) AS scanned,
           (SELECT coalesce(sum(discountamount), 0) FROM discounts o
            WHERE o.localid = s.localid AND o.pos = s.pos AND o.ticketnumber = s.ticketnumber
              AND date_trunc('second', o.opendate) = date_trunc('second', s.opendate))::DECIMAL(19,4) AS discount,
           rounding,
           (SELECT coalesce(sum(amount), 0) FROM payments o
            WHERE o.localid = s.localid AND o.pos = s.pos AND o.ticketnumber = s.ticketnumber
              AND o.opendate = s.opendate)::DECIMAL(19,4) AS paid
    FROM sales s
)
SELECT *, (paid - scanned + discount - rounding)::DECIMAL(19,4) AS difference FROM figures WHERE abs(difference) >= 1
