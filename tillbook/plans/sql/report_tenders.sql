-- uses: payment_totals, rounding_totals
SELECT * FROM payment_totals
UNION ALL
SELECT * FROM rounding_totals
QUALIFY sum(coalesce(grossamount, 0))
    OVER (PARTITION BY id, localid, pos, opened, closed, ticketnumberopened, ticketnumberclosed, z) <> 0
