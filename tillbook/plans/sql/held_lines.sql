-- Every sale line with the `ck` and Z number of each closure that holds its ticket.
-- uses: keyed_closures, netted_lines
SELECT c.ck, c.z, n.*
FROM keyed_closures c
JOIN netted_lines n ON n.localid = c.localid AND n.pos = c.pos
WHERE n.ticketnumber BETWEEN c.ticketnumberopened AND c.ticketnumberclosed
  AND n.opendate::DATE BETWEEN c.opened::DATE AND c.closed::DATE
