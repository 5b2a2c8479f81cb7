-- uses: keyed_closures, held_lines, sales_detail
WITH sold AS (
    SELECT ck, coalesce(sum(amount), 0) - sum(discountamount) AS gross,
           count(*) FILTER (amount = discountamount) AS zero_value_lines,
           count(*) FILTER (item IS NULL OR description IS NULL) AS unlabelled_lines
    FROM held_lines WHERE documenttype = 'sale' GROUP BY ALL
),
detailed AS (
    SELECT (id, opened, closed, ticketnumberopened, ticketnumberclosed, z)::VARCHAR AS closure,
           sum(grossamount) AS gross
    FROM sales_detail GROUP BY ALL
)
SELECT c.* EXCLUDE (ck), s.gross::DECIMAL(19,4) AS header_gross, coalesce(d.gross, 0)::DECIMAL(19,4) AS detail_gross,
       (detail_gross - header_gross)::DECIMAL(19,4) AS difference, zero_value_lines, unlabelled_lines
FROM keyed_closures c
JOIN sold s USING (ck)
LEFT JOIN detailed d ON closure = (id, opened, closed, ticketnumberopened, ticketnumberclosed, z)::VARCHAR
WHERE difference <> 0
