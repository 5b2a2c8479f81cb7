-- The scans of receipts and invoices that are sales.
SELECT * FROM ticketitems i
WHERE EXISTS (SELECT 1 FROM tickets t
              WHERE t.localid = i.localid AND t.pos = i.pos AND t.ticketnumber = i.ticketnumber
                AND t.opendate = i.opendate AND documenttype = 'sale' AND invoicetype IN ('TEL', 'ICAE'))
