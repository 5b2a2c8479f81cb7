-- uses: guide_lines
WITH sums AS (
    SELECT id, localid, pos, opened, closed, ticketnumberopened, ticketnumberclosed, z, documentnumber, item,
           (round_even(coalesce(sum(quantity), 0) * 1000, 0)::BIGINT * 0.001)::DECIMAL(19,4) AS quantity,
           coalesce(sum(g.amount), 0)::BIGINT AS amount,
           coalesce(sum(net), 0)::DECIMAL(19,4) AS netamount,
           coalesce(sum(g.amount - net), 0)::DECIMAL(19,4) AS taxamount
    FROM (SELECT *, round_even(amount * 100000 / 119, 0)::BIGINT * 0.001 AS net FROM guide_lines) g
    WHERE z IS NOT NULL AND documentnumber IS NOT NULL AND item IS NOT NULL
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY id, localid, pos, opened, closed, ticketnumberopened, ticketnumberclosed, z
                              ORDER BY documentnumber, item))::INT AS position
FROM sums WHERE quantity <> 0
