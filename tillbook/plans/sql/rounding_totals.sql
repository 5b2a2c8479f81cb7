-- uses: keyed_closures, held_tickets
SELECT c.* EXCLUDE (ck), 0::BIGINT AS paymentid, 'REDONDEO' AS name, '' AS cardtype, invoicetype,
       sum(rounded)::DECIMAL(19,4) AS grossamount, 0::DECIMAL(19,4) AS taxamount, 0::DECIMAL(19,4) AS netamount,
       '0' AS sendstate, '0' AS sendresponse
FROM keyed_closures c JOIN held_tickets USING (ck)
WHERE documenttype = 'sale' AND invoicetype IN ('TEL', 'ICAE')
GROUP BY ALL
