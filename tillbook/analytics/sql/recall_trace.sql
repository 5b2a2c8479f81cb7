-- A shortest chain visits no store twice, so the number of an item's receiving stores bounds its length.
-- uses: guide_lines
WITH RECURSIVE transfers AS (
    SELECT DISTINCT item, localid AS sender, localiddestino AS receiver, date + hour::TIME AS moved,
           count(DISTINCT localiddestino) OVER (PARTITION BY item) AS receivers
    FROM guide_lines WHERE item IS NOT NULL AND quantity > 0 AND localiddestino NOT IN (0, localid)
),
chains AS (
    SELECT item, receiver, moved, 1 AS length FROM transfers WHERE sender = 101
    UNION
    SELECT t.item, t.receiver, t.moved, length + 1
    FROM chains c JOIN transfers t ON t.item = c.item AND t.sender = c.receiver AND t.moved >= c.moved
    WHERE length < receivers
)
SELECT item, receiver AS localid, min(moved) AS earliest_arrival, min(length) AS fewest_transfers
FROM chains WHERE receiver <> 101 GROUP BY ALL
