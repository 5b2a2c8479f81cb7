-- uses: keyed_closures, held_tickets
SELECT c.* EXCLUDE (ck), numerodeposito AS folio, tipodeposito AS type, montodeposito AS amount,
       '0' AS sendstate, '0' AS sendresponse
FROM keyed_closures c JOIN held_tickets USING (ck)
WHERE documenttype = 'deposit'
