-- uses: sold_scans
WITH points AS (
    SELECT item, date_trunc('week', opendate) AS week,
           ln(sum(signednationalamount)::DOUBLE / sum(umsignedquantity)) AS x,
           ln(sum(umsignedquantity)::DOUBLE / sum(sum(umsignedquantity)) OVER (PARTITION BY week)) AS y
    FROM sold_scans WHERE item IS NOT NULL AND umsignedquantity > 0 AND signednationalamount > 0 GROUP BY item, week
)
SELECT item, count(*) AS week_count, covar_pop(x, y) / var_pop(x) AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept
FROM points GROUP BY item HAVING week_count >= 6 AND stddev_pop(x) > 0.01
