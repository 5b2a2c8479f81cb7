-- uses: closure_ranges
SELECT localid, pos, ticketnumber, opendate, documenttype, invoicetype,
       CASE WHEN localid IS NULL OR pos IS NULL OR ticketnumber IS NULL OR opendate IS NULL THEN 'incomplete_key'
            WHEN localid NOT BETWEEN 100 AND 999 THEN 'store_out_of_scope'
            WHEN NOT EXISTS (SELECT 1 FROM closure_ranges c WHERE c.localid = t.localid AND c.pos = t.pos
                             AND opendate::DATE BETWEEN opened::DATE AND closed::DATE) THEN 'no_closure_that_day'
            ELSE 'outside_ticket_range' END AS reason
FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM closure_ranges c
                  WHERE c.localid = t.localid AND c.pos = t.pos AND opendate::DATE BETWEEN opened::DATE AND closed::DATE
                    AND ticketnumber BETWEEN ticketnumberopened AND ticketnumberclosed)
