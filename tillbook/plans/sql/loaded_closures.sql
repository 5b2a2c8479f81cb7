-- uses: closure_ranges
SELECT * FROM closure_ranges c
WHERE EXISTS (SELECT 1 FROM closure_ledger l WHERE l.id = c.id AND l.closed IS NOT NULL)
