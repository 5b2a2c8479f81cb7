-- uses: guide_lines
WITH flows AS (
    SELECT date_trunc('month', date)::DATE AS guide_month, localid AS from_store, localiddestino AS to_store,
           count(DISTINCT documentnumber) AS guide_count, count(DISTINCT item) AS item_count,
           coalesce(sum(amount), 0)::BIGINT AS amount
    FROM guide_lines WHERE localiddestino NOT IN (0, localid) GROUP BY ALL
)
SELECT f.*, f.amount - coalesce(b.amount, 0) AS balance
FROM flows f
LEFT JOIN flows b ON b.guide_month = f.guide_month AND b.from_store = f.to_store AND b.to_store = f.from_store
