WITH kept AS (FROM tickets WHERE localid IS NOT NULL AND pos IS NOT NULL AND opendate IS NOT NULL),
starts AS (
    SELECT localid, pos, opendate AS first_ticket FROM kept
    WINDOW in_order AS (PARTITION BY localid, pos ORDER BY opendate)
    QUALIFY coalesce(opendate > lag(opendate) OVER in_order + INTERVAL 1 HOUR, true)
)
SELECT k.localid, k.pos, first_ticket, max(opendate) AS last_ticket, count(*) AS ticket_rows,
       count(*) FILTER (documenttype = 'sale-cancel') AS cancel_rows
FROM kept k ASOF JOIN starts s ON s.localid = k.localid AND s.pos = k.pos AND first_ticket <= opendate
GROUP BY ALL
