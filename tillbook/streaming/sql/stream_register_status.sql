-- uses: keyed_tickets
WITH closings AS (
    SELECT localid, pos, max(closed) AS last_closed FROM pos_totals
    WHERE subclass = 'postotal' AND localid IS NOT NULL AND pos IS NOT NULL AND closed IS NOT NULL GROUP BY ALL
)
SELECT localid, pos, last_closed, max(opendate) AS last_ticket,
       count(opendate) FILTER (coalesce(opendate > last_closed, true)) AS open_tickets,
       min(opendate) FILTER (coalesce(opendate > last_closed, true)) AS open_since
FROM (SELECT DISTINCT localid, pos, ticketnumber, opendate FROM keyed_tickets) FULL JOIN closings USING (localid, pos)
GROUP BY ALL
