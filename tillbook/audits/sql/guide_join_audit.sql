-- uses: keyed_tickets
WITH guides AS (
    SELECT localid, pos, ticketnumber, opendate, count(*) AS ticket_rows
    FROM keyed_tickets WHERE documenttype = 'sale' AND invoicetype = 'DGE' GROUP BY ALL
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM ticketitems o WHERE o.localid = g.localid
            AND o.pos = g.pos AND o.ticketnumber = g.ticketnumber AND o.opendate = g.opendate) AS line_rows,
           (SELECT count(*) FROM sheets o
            WHERE o.pos = g.pos AND o.ticketnumber = g.ticketnumber AND o.opendate = g.opendate) AS sheet_rows,
           (SELECT count(*) FROM dispatchguide o
            WHERE o.pos = g.pos AND o.ticketnumber = g.ticketnumber AND o.opendate = g.opendate) AS record_rows,
           (SELECT count(*) FROM guides o
            WHERE o.pos = g.pos AND o.ticketnumber = g.ticketnumber AND o.opendate = g.opendate) AS store_count
    FROM guides g
)
SELECT *, CASE WHEN 0 IN (line_rows, sheet_rows, record_rows) THEN 'lost' WHEN store_count > 1 THEN 'cross_store'
               WHEN ticket_rows * sheet_rows * record_rows > 1 THEN 'multiplied' END AS problem
FROM counted WHERE problem IS NOT NULL
