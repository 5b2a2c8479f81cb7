-- uses: sales_detail
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY localid, closing_month ORDER BY gross DESC, item))::INT AS place
    FROM (SELECT localid, date_trunc('month', closed)::DATE AS closing_month, item, sum(grossamount) AS gross,
                 sum(umquantity) AS quantity
          FROM sales_detail GROUP BY ALL)
)
SELECT p.localid, p.closing_month, p.place, p.item, p.gross, p.quantity, b.place AS previous_place
FROM placed p
LEFT JOIN placed b ON b.localid = p.localid AND b.item = p.item AND b.closing_month = p.closing_month - INTERVAL 1 MONTH
WHERE p.place <= 10
