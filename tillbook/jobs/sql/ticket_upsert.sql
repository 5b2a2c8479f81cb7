-- uses: typed_uploads
WITH candidates AS (
    SELECT * FROM tickets WHERE COLUMNS('^(localid|pos|ticketnumber|opendate)$') IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (bad_column) FROM typed_uploads WHERE bad_column IS NULL
)
SELECT *, CASE WHEN bool_and(uploadid IS NOT NULL) OVER ticket THEN 'inserted'
               WHEN uploadid IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM candidates
WINDOW ticket AS (PARTITION BY localid, pos, ticketnumber, opendate)
QUALIFY row_number() OVER (
    ticket ORDER BY received DESC, uploadid DESC NULLS LAST, document DESC NULLS LAST, documenttype DESC NULLS LAST,
    invoicetype DESC NULLS LAST, rounded DESC NULLS LAST, numerodeposito DESC NULLS LAST,
    tipodeposito DESC NULLS LAST, montodeposito DESC NULLS LAST
) = 1
