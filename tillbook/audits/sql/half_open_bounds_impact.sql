-- uses: keyed_closures, held_tickets, held_lines
SELECT * FROM (
    SELECT c.* EXCLUDE (ck),
           (SELECT count(*) FROM held_tickets t
            WHERE t.ck = c.ck AND ticketnumber = ticketnumberopened) AS dropped_tickets,
           (SELECT count(*) FROM held_tickets t
            WHERE t.ck = c.ck AND ticketnumber = ticketnumberclosed AND ticketnumber <> ticketnumberopened
              AND documenttype = 'sale' AND invoicetype = 'DGE') AS gained_guides,
           (SELECT coalesce(sum(amount), 0) - coalesce(sum(discountamount), 0) FROM held_lines l
            WHERE l.ck = c.ck AND documenttype = 'sale')::DECIMAL(19,4) AS gross_inclusive,
           (SELECT coalesce(sum(amount), 0) - coalesce(sum(discountamount), 0) FROM held_lines l
            WHERE l.ck = c.ck AND documenttype = 'sale'
              AND ticketnumber <> ticketnumberopened)::DECIMAL(19,4) AS gross_half_open
    FROM keyed_closures c
)
WHERE dropped_tickets > 0 OR gained_guides > 0
