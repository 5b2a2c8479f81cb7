-- A first load of the source, and a first load of the corrected source (`is_new`).
-- uses: warehouse_rows, ticket_upsert
WITH uploaded AS (SELECT * EXCLUDE (uploadid, outcome) FROM ticket_upsert WHERE outcome <> 'kept'),
corrected AS (
    SELECT * FROM tickets ANTI JOIN uploaded USING (localid, pos, ticketnumber, opendate)
    UNION ALL BY NAME FROM uploaded
)
SELECT *, 0 AS is_new FROM warehouse_rows
UNION ALL
SELECT *, 1 FROM (WITH tickets AS (FROM corrected) FROM ({{warehouse_rows}}))
