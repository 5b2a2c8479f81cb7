-- uses: netted_lines
WITH grouped AS (
    SELECT localid, pos, ticketnumber, date_trunc('second', opendate) AS ticket_second, item,
           count(*) AS discount_rows, coalesce(sum(discountamount), 0)::DECIMAL(19,4) AS recorded
    FROM discounts GROUP BY ALL
),
matched AS (
    SELECT *, (SELECT count(*) FROM netted_lines n
               WHERE n.localid = g.localid AND n.pos = g.pos AND n.ticketnumber = g.ticketnumber
                 AND date_trunc('second', n.opendate) = ticket_second AND n.item = g.item) AS matched_lines
    FROM grouped g
)
SELECT *, (recorded * matched_lines)::DECIMAL(19,4) AS applied, if(matched_lines = 0, 'lost', 'multiplied') AS status
FROM matched WHERE matched_lines <> 1
