-- uses: payment_totals
SELECT *, gross::DOUBLE / sum(gross) OVER (PARTITION BY localid, closing_month) AS share
FROM (SELECT localid, date_trunc('month', closed)::DATE AS closing_month, paymentid, cardtype, max(name) AS name,
             sum(grossamount) AS gross
      FROM payment_totals GROUP BY ALL)
