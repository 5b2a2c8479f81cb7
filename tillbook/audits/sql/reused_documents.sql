-- uses: keyed_tickets
SELECT localid, invoicetype, document, count(DISTINCT (pos, ticketnumber, opendate)) AS ticket_count,
       count(DISTINCT pos) AS register_count, min(opendate) AS first_used, max(opendate) AS last_used
FROM keyed_tickets
WHERE documenttype = 'sale' AND invoicetype IN ('TEL', 'ICAE', 'DGE') AND document IS NOT NULL
GROUP BY ALL
HAVING ticket_count >= 2
