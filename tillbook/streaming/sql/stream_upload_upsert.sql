-- uses: typed_uploads
SELECT * EXCLUDE (uploadid, bad_column), uploadid, count(*) OVER ticket AS versions
FROM typed_uploads WHERE bad_column IS NULL
WINDOW ticket AS (PARTITION BY localid, pos, ticketnumber, opendate)
QUALIFY row_number() OVER (ticket ORDER BY received DESC, uploadid DESC) = 1
