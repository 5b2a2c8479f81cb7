SELECT localid, pos, ticketnumber, opendate, document, invoicetype, id AS paymentid, name,
       coalesce(cardtypespdh4, '') AS cardtype, amount
FROM tickets JOIN payments USING (localid, pos, ticketnumber, opendate) JOIN paymentmodes ON id = paymentmode
WHERE documenttype = 'sale' AND id <> 40
