-- uses: keyed_tickets
WITH valued AS (
    SELECT localid, pos, ticketnumber, opendate, documenttype, sum(signednationalamount)::DECIMAL(19,4) AS total
    FROM (SELECT DISTINCT localid, pos, ticketnumber, opendate, documenttype FROM keyed_tickets)
    LEFT JOIN ticketitems USING (localid, pos, ticketnumber, opendate)
    GROUP BY ALL
)
SELECT c.* EXCLUDE (documenttype), s.ticketnumber AS sale_ticketnumber, s.opendate AS sale_opendate
FROM (FROM valued WHERE documenttype = 'sale-cancel') c
LEFT JOIN (FROM valued WHERE documenttype = 'sale' AND total > 0) s
  ON s.localid = c.localid AND s.pos = c.pos AND s.total = -c.total
 AND s.opendate < c.opendate AND s.opendate >= c.opendate - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY c.localid, c.pos, c.ticketnumber, c.opendate
                           ORDER BY s.opendate DESC, s.ticketnumber DESC) = 1
