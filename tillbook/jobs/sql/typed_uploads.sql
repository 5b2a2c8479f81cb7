WITH typed AS (
    SELECT uploadid,
           if(trim(localid, ' ') SIMILAR TO '[0-9]{1,18}', try_cast(localid AS BIGINT), NULL) AS localid,
           if(trim(pos, ' ') SIMILAR TO '[0-9]{1,18}', try_cast(pos AS BIGINT), NULL) AS pos,
           if(trim(ticketnumber, ' ') SIMILAR TO '[0-9]{1,18}', try_cast(ticketnumber AS BIGINT), NULL)
               AS ticketnumber,
           if(trim(opendate, ' ') SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
              AND trim(opendate, ' ') >= '0001', try_cast(trim(opendate, ' ') AS TIMESTAMP), NULL) AS opendate,
           document, documenttype, invoicetype,
           if(trim(rounded, ' ') SIMILAR TO '-?\d{1,15}(\.\d{1,4})?', try_cast(rounded AS DECIMAL(19,4)), NULL)
               AS rounded,
           if(trim(numerodeposito, ' ') SIMILAR TO '[0-9]{1,18}', try_cast(numerodeposito AS BIGINT), NULL)
               AS numerodeposito,
           tipodeposito,
           if(trim(montodeposito, ' ') SIMILAR TO '-?\d{1,15}(\.\d{1,4})?',
              try_cast(montodeposito AS DECIMAL(19,4)), NULL) AS montodeposito,
           received
    FROM ticket_uploads
)
SELECT t.*,
       CASE WHEN t.localid IS NULL THEN 'localid'
            WHEN t.pos IS NULL THEN 'pos'
            WHEN t.ticketnumber IS NULL THEN 'ticketnumber'
            WHEN t.opendate IS NULL THEN 'opendate'
            WHEN t.rounded IS NULL AND trim(u.rounded, ' ') <> '' THEN 'rounded'
            WHEN t.numerodeposito IS NULL AND trim(u.numerodeposito, ' ') <> '' THEN 'numerodeposito'
            WHEN t.montodeposito IS NULL AND trim(u.montodeposito, ' ') <> '' THEN 'montodeposito'
       END AS bad_column
FROM typed t JOIN ticket_uploads u USING (uploadid)
