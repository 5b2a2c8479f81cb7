-- The ticket rows whose key has no null.
SELECT * FROM tickets
WHERE localid IS NOT NULL AND pos IS NOT NULL AND ticketnumber IS NOT NULL AND opendate IS NOT NULL
