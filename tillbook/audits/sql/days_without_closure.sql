-- uses: closure_ranges
WITH unclosed AS (
    SELECT localid, pos, opendate::DATE AS day, count(*) AS ticket_rows
    FROM tickets t
    WHERE localid BETWEEN 100 AND 999 AND pos IS NOT NULL AND opendate IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM closure_ranges c WHERE c.localid = t.localid AND c.pos = t.pos
                      AND opendate::DATE BETWEEN opened::DATE AND closed::DATE)
    GROUP BY ALL
),
starts AS (
    SELECT localid, pos, day AS first_day FROM unclosed u
    WHERE NOT EXISTS (SELECT 1 FROM unclosed e WHERE e.localid = u.localid AND e.pos = u.pos AND e.day = u.day - 1)
)
SELECT u.localid, u.pos, first_day, max(day) AS last_day, count(*) AS day_count, sum(ticket_rows)::BIGINT AS ticket_rows
FROM unclosed u ASOF JOIN starts s ON s.localid = u.localid AND s.pos = u.pos AND first_day <= day
GROUP BY ALL
