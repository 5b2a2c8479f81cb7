-- Closures with a number `ck` that stands for their eight columns.
-- uses: closure_ranges
SELECT row_number() OVER (ORDER BY id, opened, closed, ticketnumberopened, ticketnumberclosed, z) AS ck, *
FROM closure_ranges
