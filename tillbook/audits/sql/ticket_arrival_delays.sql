-- uses: keyed_tickets
WITH delays AS (
    SELECT localid, floor((epoch_us(min(received)) - epoch_us(opendate)) / 1000000)::BIGINT AS delay
    FROM keyed_tickets GROUP BY localid, pos, ticketnumber, opendate
)
SELECT localid, count(*) AS ticket_count, count(*) FILTER (delay > 3600) AS over_one_hour,
       list(delay ORDER BY delay)[(ticket_count + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(99 * ticket_count + 99) // 100] AS p99_seconds, max(delay) AS max_seconds
FROM delays GROUP BY localid
