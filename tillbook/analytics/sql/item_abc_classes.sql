-- uses: sold_scans
WITH shares AS (
    SELECT localid, item, sum(signednationalamount) AS scanned,
           sum(scanned) OVER (PARTITION BY localid ORDER BY scanned DESC, item) AS running,
           sum(scanned) OVER (PARTITION BY localid) AS overall
    FROM sold_scans WHERE item IS NOT NULL GROUP BY localid, item HAVING scanned > 0
)
SELECT localid, item, scanned, running::DOUBLE / overall AS cumulative_share,
       CASE WHEN running - scanned < 0.80 * overall THEN 'A' WHEN running - scanned < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM shares
