-- uses: sales_detail, guide_lines
WITH moved AS (
    SELECT localid, closed, item, 'sold' AS kind, umquantity AS quantity FROM sales_detail
    UNION ALL SELECT localid, closed, item, 'sent', quantity FROM guide_lines
    UNION ALL SELECT localiddestino, closed, item, 'taken_in', quantity FROM guide_lines
    WHERE localiddestino NOT IN (0, localid)
)
SELECT localid, date_trunc('month', closed)::DATE AS closing_month, item,
       coalesce(sum(quantity) FILTER (kind = 'sold'), 0) AS sold,
       coalesce(sum(quantity) FILTER (kind = 'sent'), 0) AS sent,
       coalesce(sum(quantity) FILTER (kind = 'taken_in'), 0) AS taken_in, taken_in - sent - sold AS net_change
FROM moved WHERE item IS NOT NULL
GROUP BY localid, closing_month, item
