-- uses: sales_header
SELECT CASE WHEN pos IS NOT NULL THEN 'register' WHEN localid IS NOT NULL THEN 'store' ELSE 'chain' END AS level,
       localid, pos, closing_month, count(*) AS closures, sum(grossamountboleta) AS receipts,
       sum(grossamountfactura) AS invoices, sum(grossamounttotal) AS gross, sum(netamounttotal) AS net,
       sum(taxamounttotal) AS tax, sum(discountamountsale) AS discount
FROM (SELECT *, date_trunc('month', closed)::DATE AS closing_month FROM sales_header)
GROUP BY ROLLUP (localid, pos), ROLLUP (closing_month)
HAVING closures > 0
