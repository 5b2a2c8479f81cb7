-- uses: sold_scans
WITH daily AS (
    SELECT localid, item, day, first(unitamount ORDER BY scans DESC, unitamount DESC) AS price
    FROM (SELECT localid, item, opendate::DATE AS day, unitamount, count(*) AS scans
          FROM sold_scans WHERE item IS NOT NULL AND unitamount > 0 GROUP BY ALL)
    GROUP BY ALL
),
runs AS (
    SELECT localid, item, price, min(day) AS valid_from, count(*) AS days_seen
    FROM (SELECT *, row_number() OVER (PARTITION BY localid, item ORDER BY day)
                  - row_number() OVER (PARTITION BY localid, item, price ORDER BY day) AS run FROM daily)
    GROUP BY localid, item, price, run
)
SELECT localid, item, valid_from, lead(valid_from) OVER (PARTITION BY localid, item ORDER BY valid_from) AS valid_to,
       price, days_seen
FROM runs
