-- Which gates each closure meets. `closure` packs the columns that tell closures apart into one join key.
-- uses: keyed_closures, held_lines, payment_totals, closure_deposits
WITH packed AS (
    SELECT *, (id, opened, closed, ticketnumberopened, ticketnumberclosed, z)::VARCHAR AS closure FROM keyed_closures
)
SELECT * EXCLUDE (ck),
       ck IN (SELECT ck FROM held_lines WHERE documenttype = 'sale') AS has_sale,
       closure IN (SELECT (id, opened, closed, ticketnumberopened, ticketnumberclosed, z)::VARCHAR
                   FROM payment_totals) AS has_payment,
       closure IN (SELECT (id, opened, closed, ticketnumberopened, ticketnumberclosed, z)::VARCHAR
                   FROM closure_deposits) AS has_deposit
FROM packed
