-- uses: closure_ranges
SELECT localid, closed::DATE AS closing_day, count(*) AS found,
       count(*) FILTER (in_ledger) AS loaded, count(*) FILTER (NOT in_ledger) AS pending
FROM (
    SELECT *, EXISTS (SELECT 1 FROM closure_ledger l
                      WHERE l.id = c.id AND l.closed::DATE = c.closed::DATE) AS in_ledger
    FROM closure_ranges c
)
GROUP BY ALL
