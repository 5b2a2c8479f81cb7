WITH closings AS (SELECT * FROM pos_totals WHERE subclass = 'postotal'),
dated AS (
    SELECT c.*,
           (SELECT max(e.opened) FROM closings e
            WHERE e.localid = c.localid AND e.pos = c.pos AND e.opened < c.opened) AS earlier_opening
    FROM closings c
    WHERE c.localid BETWEEN 100 AND 999 AND c.pos IS NOT NULL AND c.closed IS NOT NULL
)
SELECT DISTINCT
    strftime(d.closed, '%y%m%d%H%M%S') || d.localid || d.pos AS id,
    d.localid, d.pos, d.opened, d.closed,
    coalesce(e.ticketsequencenumber, 0) AS ticketnumberopened,
    coalesce(d.ticketsequencenumber, 0) AS ticketnumberclosed,
    d.znumber AS z
FROM dated d
LEFT JOIN closings e ON e.localid = d.localid AND e.pos = d.pos AND e.opened = d.earlier_opening
