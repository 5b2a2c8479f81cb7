-- uses: warehouse_rows, pending_closures
SELECT dataset, localid, count(*) AS row_count, count(DISTINCT id) AS id_count,
       coalesce(sum(control), 0)::DECIMAL(38,4) AS control_sum
FROM warehouse_rows
WHERE passes_gates AND id IN (SELECT id FROM pending_closures)
GROUP BY ALL
