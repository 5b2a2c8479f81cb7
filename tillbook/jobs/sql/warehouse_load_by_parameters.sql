-- uses: warehouse_rows
WITH first_run AS (
    SELECT 1 AS run, * FROM warehouse_rows w
    WHERE localid = 101 AND pos = 1 AND closed::DATE BETWEEN '2024-02-01' AND '2024-02-29'
      AND NOT EXISTS (SELECT 1 FROM closure_ledger l
                      WHERE l.id = w.id AND l.closed::DATE BETWEEN '2024-02-01' AND '2024-02-29')
      AND (module = 'LEDGER' OR module IN ('VENTAS', 'GUIAS') AND has_sale)
),
second_run AS (
    SELECT 2 AS run, * FROM warehouse_rows w
    WHERE year(closed) = 2024 AND id NOT IN (SELECT id FROM first_run)
      AND NOT EXISTS (SELECT 1 FROM closure_ledger l WHERE l.id = w.id AND year(l.closed) = 2024)
      AND (module = 'LEDGER' OR module IN ('MEDIOS_PAGO', 'REDONDEOS') AND has_payment
           OR module = 'DEPOSITOS' AND has_payment AND has_deposit)
)
SELECT run, dataset, localid, count(*) AS row_count, count(DISTINCT id) AS id_count,
       coalesce(sum(control), 0)::DECIMAL(38,4) AS control_sum
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
GROUP BY ALL
