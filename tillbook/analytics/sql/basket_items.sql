-- One row per `basket` and item in it.
-- uses: sold_scans
SELECT dense_rank() OVER (ORDER BY localid, pos, ticketnumber, opendate) AS basket, item
FROM sold_scans WHERE item IS NOT NULL
GROUP BY localid, pos, ticketnumber, opendate, item HAVING sum(umsignedquantity) > 0
