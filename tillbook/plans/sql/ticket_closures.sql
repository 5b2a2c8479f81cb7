-- uses: keyed_closures, held_tickets
SELECT c.* EXCLUDE (ck), t.ticketnumber, t.opendate, t.documenttype, t.invoicetype, t.strictly_inside
FROM keyed_closures c JOIN held_tickets t USING (ck)
