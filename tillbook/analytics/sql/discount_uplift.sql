-- uses: sold_scans
WITH flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM discounts d
                      WHERE d.localid = s.localid AND d.pos = s.pos AND d.ticketnumber = s.ticketnumber
                        AND d.item = s.item AND date_trunc('second', d.opendate) = date_trunc('second', s.opendate)
                        AND discountamount > 0) AS discounted
    FROM sold_scans s WHERE item IS NOT NULL AND umsignedquantity > 0
),
weekly AS (
    SELECT item, date_trunc('week', opendate), avg(discounted::INT) >= 0.5 AS promoted,
           sum(umsignedquantity) AS quantity
    FROM flagged GROUP BY ALL
)
SELECT item, count(*) FILTER (promoted) AS promoted_weeks, count(*) FILTER (NOT promoted) AS plain_weeks,
       avg(quantity) FILTER (promoted) AS promoted_quantity, avg(quantity) FILTER (NOT promoted) AS plain_quantity,
       promoted_quantity / plain_quantity AS uplift
FROM weekly GROUP BY item HAVING promoted_weeks > 0 AND plain_weeks > 0
