-- uses: keyed_closures, held_tickets
SELECT t.localid, t.pos, ticketnumber, opendate, count(DISTINCT ck) AS closure_count, min(closed) AS first_closed,
       max(closed) AS last_closed,
       if(count(DISTINCT ck) FILTER (ticketnumber <> ticketnumberopened) > 1, 'overlap', 'boundary') AS cause
FROM held_tickets t JOIN keyed_closures USING (ck)
GROUP BY t.localid, t.pos, ticketnumber, opendate
HAVING closure_count > 1
