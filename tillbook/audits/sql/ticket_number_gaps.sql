-- uses: keyed_closures, held_tickets
SELECT c.* EXCLUDE (ck), ticketnumber + 1 AS first_missing, next_number - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing
FROM keyed_closures c
JOIN (SELECT ck, ticketnumber, lead(ticketnumber) OVER (PARTITION BY ck ORDER BY ticketnumber) AS next_number
      FROM held_tickets) USING (ck)
WHERE missing > 0
