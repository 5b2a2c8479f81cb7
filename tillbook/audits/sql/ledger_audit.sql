-- uses: closure_ranges
WITH counted AS (
    SELECT id, count(*) AS ledger_rows, count(closed) AS dated_rows,
           (SELECT count(*) FROM closure_ranges c WHERE c.id = l.id) AS source_closures
    FROM closure_ledger l GROUP BY id
)
SELECT *, CASE WHEN source_closures = 0 THEN 'not_in_source' WHEN dated_rows = 0 THEN 'undated'
               WHEN source_closures > 1 THEN 'shared_id' WHEN ledger_rows > 1 THEN 'repeated' END AS problem
FROM counted WHERE problem IS NOT NULL
