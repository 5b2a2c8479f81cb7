WITH deposits AS (
    SELECT localid, pos, ticketnumber, opendate, numerodeposito AS folio, montodeposito AS amount,
           count(*) AS equal_rows, localid + pos + ticketnumber IS NULL OR opendate IS NULL AS is_keyless
    FROM tickets WHERE documenttype = 'deposit' GROUP BY ALL
)
SELECT * EXCLUDE (equal_rows, is_keyless), if(is_keyless, equal_rows, sum(equal_rows) OVER ticket)::BIGINT AS ticket_rows,
       CASE WHEN is_keyless THEN 'incomplete_key'
            WHEN count(*) OVER ticket > 1 THEN 'conflicting'
            WHEN folio IS NULL THEN 'no_folio'
            WHEN amount IS NULL OR amount <= 0 THEN 'no_amount'
            WHEN count(DISTINCT (pos, ticketnumber, opendate)) OVER (PARTITION BY localid, folio) > 1
                THEN 'reused_folio'
            WHEN equal_rows > 1 THEN 'repeated' END AS problem
FROM deposits
WINDOW ticket AS (PARTITION BY localid, pos, ticketnumber, opendate)
QUALIFY problem IS NOT NULL
