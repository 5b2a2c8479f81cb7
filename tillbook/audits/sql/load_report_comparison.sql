-- Both forms draw on the same rows, so it is enough to know which form shows each.
-- uses: warehouse_rows
WITH judged AS (
    SELECT *, module <> 'REDONDEOS' OR sum(coalesce(control, 0)) OVER (PARTITION BY closure, module) <> 0 AS is_reported
    FROM warehouse_rows WHERE module <> 'LEDGER'
)
SELECT dataset, localid, count(*) FILTER (passes_gates AND is_reported) AS in_both,
       count(*) FILTER (NOT is_reported) AS load_only, count(*) FILTER (NOT passes_gates) AS report_only
FROM judged
WHERE passes_gates OR is_reported
GROUP BY ALL
