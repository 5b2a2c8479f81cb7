-- uses: sales_header
WITH medians AS (
    SELECT localid, pos, list(grossamounttotal ORDER BY grossamounttotal)[(count(*) + 1) // 2] AS median_gross
    FROM sales_header GROUP BY ALL HAVING count(*) >= 10
),
spreads AS (
    SELECT localid, pos, median_gross,
           list_sort(list(abs(grossamounttotal - median_gross)))[(count(*) + 1) // 2]::DECIMAL(19,4) AS spread
    FROM sales_header JOIN medians USING (localid, pos) GROUP BY ALL
)
SELECT id, localid, pos, opened, closed, ticketnumberopened, ticketnumberclosed, z, grossamounttotal AS gross,
       median_gross, spread, (gross - median_gross)::DOUBLE / spread AS score
FROM sales_header JOIN spreads USING (localid, pos)
WHERE spread > 0 AND abs(gross - median_gross) > 5 * spread
