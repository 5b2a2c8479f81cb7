-- uses: closure_ranges
SELECT *, greatest(coalesce(z - lag(z) OVER in_order - 1, 0), 0) AS missing_z,
       ticketnumberopened > ticketnumberclosed AS counter_reversed,
       coalesce(opened > closed, true) AS bad_times,
       coalesce(opened < lag(closed) OVER in_order, false) AS overlaps_previous,
       count(*) OVER (PARTITION BY id) > 1 AS shared_id
FROM closure_ranges
WINDOW in_order AS (PARTITION BY localid, pos
                    ORDER BY closed, opened NULLS FIRST, ticketnumberopened, ticketnumberclosed, z NULLS FIRST)
QUALIFY missing_z > 0 OR counter_reversed OR bad_times OR overlaps_previous OR shared_id
