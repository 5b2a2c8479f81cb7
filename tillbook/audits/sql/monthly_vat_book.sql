-- uses: sales_header
WITH entries AS (
    SELECT localid, closed, 'TEL' AS invoicetype, grossamountboleta AS gross, netamountboleta AS net,
           taxamountboleta AS tax
    FROM sales_header
    UNION ALL
    SELECT localid, closed, 'ICAE', grossamountfactura, netamountfactura, taxamountfactura FROM sales_header
),
monthly AS (
    SELECT localid, date_trunc('month', closed)::DATE AS closing_month, invoicetype,
           count(*) FILTER (gross <> 0) AS closures, sum(gross) AS gross, sum(net) AS net, sum(tax) AS tax
    FROM entries GROUP BY ALL
)
SELECT *,
       (round_even(gross * 1000 - round_even(gross * 100000 / 119, 0)::BIGINT, 0)::BIGINT * 0.001)::DECIMAL(38,4)
           AS tax_on_total,
       tax - tax_on_total AS drift
FROM monthly
