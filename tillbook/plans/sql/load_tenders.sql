-- uses: closure_gates, payment_totals, rounding_totals
SELECT * FROM (SELECT * FROM payment_totals UNION ALL SELECT * FROM rounding_totals)
WHERE (id, opened, closed, ticketnumberopened, ticketnumberclosed, z)::VARCHAR
    IN (SELECT closure FROM closure_gates WHERE has_sale AND has_payment)
