WITH RECURSIVE labels AS (
    SELECT DISTINCT item, nullif(trim(lower(description), ' '), '') AS label FROM ticketitems WHERE item IS NOT NULL
),
links AS (SELECT DISTINCT a.item, b.item AS other FROM labels a JOIN labels b USING (label)),
reach AS (
    SELECT item, item AS relative FROM labels
    UNION
    SELECT r.item, l.other FROM reach r JOIN links l ON l.item = r.relative
)
SELECT item, min(relative) AS family, count(*) AS family_size FROM reach GROUP BY item
