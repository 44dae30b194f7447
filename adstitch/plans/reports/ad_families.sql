WITH RECURSIVE
titled AS (SELECT DISTINCT ad_id, nullif(lower(trim(ad_title, ' ')), '') AS title FROM impression_rows WHERE ad_id <> ''),
links AS (SELECT DISTINCT a.ad_id, b.ad_id AS other FROM titled a JOIN titled b USING (title)),
reached (ad_id, relative) AS (
    SELECT ad_id, ad_id FROM titled
    UNION
    SELECT reached.ad_id, other FROM reached JOIN links ON links.ad_id = reached.relative
)
SELECT ad_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY ad_id
