-- DuckDB's `levenshtein` counts bytes, so each other character first becomes an ASCII one that neither text has.
WITH unresolved AS (
    SELECT deliveryaddress, count(*) AS guide_rows FROM dispatchguide
    WHERE patent IN (2, 6) AND deliveryaddress IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM addresses WHERE upper(address) = deliveryaddress)
    GROUP BY ALL
),
candidates AS (
    SELECT deliveryaddress, id, trim(upper(deliveryaddress), ' ') AS written, trim(upper(address), ' ') AS meant
    FROM unresolved, addresses
    WHERE abs(length(written) - length(meant)) <= 3
      AND levenshtein(regexp_replace(written, '[^ -~]', '?', 'g'), regexp_replace(meant, '[^ -~]', '?', 'g')) <= 3
),
measured AS (
    SELECT *, coalesce(array_to_string(list_distinct(regexp_extract_all(written || meant, '[^ -~]')), ''), '') AS wide,
           levenshtein(translate(written, wide, 'abcdefghijklmnopqrstuvwxyz'),
                       translate(meant, wide, 'abcdefghijklmnopqrstuvwxyz'))::INT AS distance
    FROM candidates
)
SELECT deliveryaddress, guide_rows, id AS suggested_id, distance
FROM unresolved LEFT JOIN (FROM measured WHERE distance <= 3) USING (deliveryaddress)
QUALIFY row_number() OVER (PARTITION BY deliveryaddress ORDER BY distance, id) = 1
