-- uses: sold_scans
WITH weekly AS (
    SELECT localid, date_trunc('week', opendate)::DATE AS week_start, item, sum(umsignedquantity)::DOUBLE AS quantity,
           sum(signednationalamount)::DOUBLE AS value
    FROM sold_scans WHERE item IS NOT NULL AND umsignedquantity > 0 AND signednationalamount > 0 GROUP BY ALL
),
links AS (
    SELECT w.localid, w.week_start, count(b.item) AS matched_items,
           coalesce(sum(w.value / w.quantity * b.quantity) / sum(b.value), 1) AS link
    FROM weekly w LEFT JOIN weekly b ON b.localid = w.localid AND b.item = w.item AND b.week_start = w.week_start - 7
    GROUP BY ALL
)
SELECT *, 100 * exp(sum(ln(link)) OVER (PARTITION BY localid ORDER BY week_start)) AS price_index FROM links
