-- Every ticket row with the `ck` of each closure that holds it.
-- uses: keyed_closures
SELECT c.ck, t.*, t.ticketnumber NOT IN (c.ticketnumberopened, c.ticketnumberclosed) AS strictly_inside
FROM keyed_closures c
JOIN tickets t ON t.localid = c.localid AND t.pos = c.pos
WHERE t.ticketnumber BETWEEN c.ticketnumberopened AND c.ticketnumberclosed
  AND t.opendate::DATE BETWEEN c.opened::DATE AND c.closed::DATE
