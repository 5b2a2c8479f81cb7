SELECT localid, date_trunc('hour', opendate) AS hour_start, id AS paymentid, name, count(*) AS payment_rows,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS taken, coalesce(sum(amount) FILTER (amount < 0), 0) AS paid_out
FROM payments JOIN paymentmodes ON id = paymentmode
WHERE id <> 40 AND localid IS NOT NULL AND opendate IS NOT NULL
GROUP BY ALL
