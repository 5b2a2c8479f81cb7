-- uses: closure_ranges
SELECT id, localid, pos, opened, closed,
       ticketnumberopened AS ticketnumber_opened, ticketnumberclosed AS ticketnumber_closed, z AS znumber,
       'postotal' AS subclass, '0' AS state
FROM closure_ranges c
WHERE NOT EXISTS (SELECT 1 FROM closure_ledger l WHERE l.id = c.id AND l.closed IS NOT NULL)
