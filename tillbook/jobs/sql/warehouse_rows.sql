-- Every row that a load without gates would write, with its control value and the gates its closure meets.
-- uses: closure_gates, closure_ranges, sales_header, sales_detail, item_prices, payment_totals
-- uses: rounding_totals, closure_deposits, guide_header, guide_detail
WITH stacked AS (
    SELECT *, 'closures' AS dataset, 'LEDGER' AS module, ticketnumberclosed AS control FROM closure_ranges
    UNION ALL BY NAME
    SELECT *, 'sales_header' AS dataset, 'VENTAS' AS module, grossamounttotal AS control FROM sales_header
    UNION ALL BY NAME
    SELECT *, 'sales_detail' AS dataset, 'VENTAS' AS module, grossamount AS control FROM sales_detail
    UNION ALL BY NAME
    SELECT *, 'item_prices' AS dataset, 'VENTAS' AS module, unitamount AS control FROM item_prices
    UNION ALL BY NAME
    SELECT *, 'tenders' AS dataset, 'MEDIOS_PAGO' AS module, grossamount AS control FROM payment_totals
    UNION ALL BY NAME
    SELECT *, 'tenders' AS dataset, 'REDONDEOS' AS module, grossamount AS control FROM rounding_totals
    UNION ALL BY NAME
    SELECT *, 'deposits' AS dataset, 'DEPOSITOS' AS module, amount AS control FROM closure_deposits
    UNION ALL BY NAME
    SELECT *, 'guide_header' AS dataset, 'GUIAS' AS module, localiddestino AS control FROM guide_header
    UNION ALL BY NAME
    SELECT *, 'guide_detail' AS dataset, 'GUIAS' AS module, amount AS control FROM guide_detail
)
SELECT dataset, module, control, s.taxamount, s::VARCHAR AS content, g.*,
       CASE WHEN module = 'LEDGER' THEN true
            WHEN module = 'VENTAS' THEN has_sale
            WHEN module IN ('MEDIOS_PAGO', 'REDONDEOS') THEN has_sale AND has_payment
            ELSE has_sale AND has_payment AND has_deposit END AS passes_gates
FROM stacked s
JOIN closure_gates g
  ON g.closure = (s.id, s.opened, s.closed, s.ticketnumberopened, s.ticketnumberclosed, s.z)::VARCHAR
