-- uses: sold_scans
WITH sale_days AS (
    SELECT DISTINCT localid, item, opendate::DATE AS day FROM sold_scans WHERE item IS NOT NULL AND umsignedquantity > 0
),
trading_days AS (SELECT DISTINCT localid, day FROM sale_days),
steps AS (
    SELECT localid, item, day AS last_sold, lead(day) OVER (PARTITION BY localid, item ORDER BY day) AS next_sold
    FROM sale_days s
    QUALIFY 2 * count(*) OVER (PARTITION BY localid, item)
        >= (SELECT count(*) FROM trading_days t WHERE t.localid = s.localid)
)
SELECT s.*, count(*) AS missed_days
FROM steps s JOIN trading_days t ON t.localid = s.localid AND day > last_sold AND day < next_sold
GROUP BY ALL HAVING missed_days >= 3
