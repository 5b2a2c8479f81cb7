-- uses: guide_header
WITH RECURSIVE routes AS (SELECT localid, localiddestino FROM guide_header WHERE localiddestino NOT IN (0, localid)),
links AS (SELECT localid, localiddestino AS partner FROM routes UNION SELECT localiddestino, localid FROM routes),
reach AS (
    SELECT localid, localid AS member FROM links
    UNION
    SELECT r.localid, l.partner FROM reach r JOIN links l ON l.localid = r.member
)
SELECT localid, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.localid = r.localid) AS partners
FROM reach r GROUP BY localid
