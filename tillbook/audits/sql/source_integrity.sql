WITH verdicts AS (
    SELECT 'ticketitems' AS table_name, 'no_ticket' AS rule, (SELECT count(*) FROM ticketitems) AS row_count,
           count(*) AS failed_rows
    FROM ticketitems ANTI JOIN tickets USING (localid, pos, ticketnumber, opendate)
    UNION ALL SELECT 'payments', 'no_ticket', (SELECT count(*) FROM payments), count(*)
    FROM payments ANTI JOIN tickets USING (localid, pos, ticketnumber, opendate)
    UNION ALL SELECT 'discounts', 'no_ticket', (SELECT count(*) FROM discounts), count(*)
    FROM discounts d ANTI JOIN tickets t ON d.localid = t.localid AND d.pos = t.pos
     AND d.ticketnumber = t.ticketnumber AND date_trunc('second', d.opendate) = date_trunc('second', t.opendate)
    UNION ALL SELECT 'sheets', 'no_ticket', (SELECT count(*) FROM sheets), count(*)
    FROM sheets ANTI JOIN tickets USING (pos, ticketnumber, opendate)
    UNION ALL SELECT 'dispatchguide', 'no_ticket', (SELECT count(*) FROM dispatchguide), count(*)
    FROM dispatchguide ANTI JOIN tickets USING (pos, ticketnumber, opendate)
    UNION ALL SELECT 'ticketitems', 'unknown_measure', count(*), count(*) FILTER (id IS NULL)
    FROM ticketitems LEFT JOIN measure_units ON id = measure
    UNION ALL SELECT 'payments', 'unknown_mode', count(*), count(*) FILTER (id IS NULL)
    FROM payments LEFT JOIN paymentmodes ON id = paymentmode
    UNION ALL SELECT 'tickets', 'null_key', count(*),
           count(*) FILTER (localid IS NULL OR pos IS NULL OR ticketnumber IS NULL OR opendate IS NULL)
    FROM tickets
    UNION ALL SELECT 'tickets', 'repeated_key', (SELECT count(*) FROM tickets), count(*)
    FROM tickets SEMI JOIN (SELECT localid, pos, ticketnumber, opendate FROM tickets GROUP BY ALL HAVING count(*) > 1)
    USING (localid, pos, ticketnumber, opendate)
    UNION ALL SELECT 'tickets', 'no_lines', (SELECT count(*) FROM tickets), count(*) FILTER (documenttype = 'sale')
    FROM tickets ANTI JOIN ticketitems USING (localid, pos, ticketnumber, opendate)
    UNION ALL SELECT 'tickets', 'no_payment', (SELECT count(*) FROM tickets), count(*) FILTER (documenttype = 'sale')
    FROM tickets ANTI JOIN payments USING (localid, pos, ticketnumber, opendate)
)
SELECT * FROM verdicts
