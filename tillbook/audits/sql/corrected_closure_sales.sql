-- The corrected figures are those of a settlement in which each ticket has only its newest counted row.
-- uses: keyed_closures, held_lines
WITH newest AS (
    SELECT * FROM tickets
    WHERE documenttype IN ('sale', 'sale-cancel') AND invoicetype IN ('TEL', 'ICAE')
    QUALIFY row_number() OVER (
        PARTITION BY localid, pos, ticketnumber, opendate
        ORDER BY received DESC, document DESC NULLS LAST, documenttype DESC, invoicetype DESC
    ) = 1
),
once AS (
    SELECT ck, sum(if(documenttype = 'sale', coalesce(amount, 0) - discountamount, 0)) AS sold,
           sum(if(documenttype = 'sale', 0, -coalesce(amount, 0) - discountamount)) AS undone
    FROM (WITH tickets AS (FROM newest) FROM ({{held_lines}}))
    GROUP BY ck
),
sums AS (
    SELECT ck, sum(if(documenttype = 'sale', coalesce(amount, 0) - discountamount, 0))::DECIMAL(19,4) AS gross,
           (gross - sold)::DECIMAL(19,4) AS repeated, undone::DECIMAL(19,4) AS cancelled
    FROM held_lines JOIN once USING (ck) GROUP BY ck, sold, undone
)
SELECT * EXCLUDE (ck), (gross - repeated - cancelled)::DECIMAL(19,4) AS corrected
FROM keyed_closures JOIN sums USING (ck)
WHERE repeated <> 0 OR cancelled <> 0
