WITH netted AS (
    SELECT localid, pos, ticketnumber, opendate, document, documenttype, invoicetype,
           item, description, unitamount, m.id AS idmeasure, m.name AS descripcion, m.decimals,
           sum(umsignedquantity)::DECIMAL(19,4) AS umquantity,
           sum(signednationalamount)::DECIMAL(19,4) AS amount
    FROM tickets
    JOIN ticketitems USING (localid, pos, ticketnumber, opendate)
    JOIN measure_units m ON m.id = measure
    WHERE documenttype IN ('sale', 'sale-cancel') AND invoicetype IN ('TEL', 'ICAE')
    GROUP BY ALL
)
SELECT n.*,
       (SELECT coalesce(sum(d.discountamount), 0) FROM discounts d
        WHERE d.localid = n.localid AND d.pos = n.pos AND d.ticketnumber = n.ticketnumber AND d.item = n.item
          AND date_trunc('second', d.opendate) = date_trunc('second', n.opendate)
       )::DECIMAL(19,4) AS discountamount,
       strftime(opendate, '%m%d%Y%H%M%S') || '.' || ticketnumber || '.' || localid || '.' || pos || '.' || item
           AS thecode
FROM netted n
