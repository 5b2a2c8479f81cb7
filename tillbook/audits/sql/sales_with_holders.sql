-- Every sale with its gross and the number of closures that hold it.
-- uses: closure_ranges, netted_lines
SELECT *, (SELECT count(*) FROM closure_ranges c
           WHERE c.localid = s.localid AND c.pos = s.pos
             AND s.ticketnumber BETWEEN c.ticketnumberopened AND c.ticketnumberclosed
             AND s.opendate::DATE BETWEEN c.opened::DATE AND c.closed::DATE) AS holders
FROM (
    SELECT localid, pos, ticketnumber, opendate, coalesce(sum(amount), 0) - sum(discountamount) AS gross
    FROM netted_lines WHERE documenttype = 'sale' GROUP BY ALL
) s
