-- uses: closure_gates, guide_header
WITH guide_counts AS (
    SELECT (id, opened, closed, ticketnumberopened, ticketnumberclosed, z)::VARCHAR AS closure, count(*) AS guides
    FROM guide_header GROUP BY ALL
)
SELECT g.* EXCLUDE (closure),
       CASE WHEN NOT has_sale THEN 'VENTAS' WHEN NOT has_payment THEN 'MEDIOS_PAGO'
            WHEN NOT has_deposit THEN 'DEPOSITOS' END AS stopped_at,
       if(stopped_at IS NULL, 0, coalesce(guides, 0)) AS lost_guides
FROM closure_gates g LEFT JOIN guide_counts USING (closure)
