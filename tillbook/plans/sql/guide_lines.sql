-- uses: keyed_closures, held_tickets
SELECT c.* EXCLUDE (ck), s.thenumber AS documentnumber, i.item, i.umsignedquantity AS quantity,
       trunc(i.amount)::BIGINT AS amount, t.opendate::DATE AS date, strftime(t.opendate, '%H:%M:%S') AS hour,
       r.patent, if(r.patent IN (2, 6), coalesce(a.id, 0), t.localid) AS localiddestino
FROM held_tickets t
JOIN ticketitems i USING (localid, pos, ticketnumber, opendate)
JOIN sheets s USING (pos, ticketnumber, opendate)
JOIN dispatchguide r USING (pos, ticketnumber, opendate)
JOIN keyed_closures c USING (ck)
LEFT JOIN addresses a ON upper(a.address) = if(r.patent IN (2, 6), r.deliveryaddress, NULL)
WHERE t.documenttype = 'sale' AND t.invoicetype = 'DGE' AND t.strictly_inside
