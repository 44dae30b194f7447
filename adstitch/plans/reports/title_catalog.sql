SELECT entity, entity_id, coalesce(last(title ORDER BY arrival_ms, seq) FILTER (title <> ''), '') AS title,
       count(DISTINCT nullif(title, '')) AS titles, count(*) AS impressions,
       min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms
FROM (
    SELECT 'ad' AS entity, ad_id AS entity_id, ad_title AS title, arrival_ms, seq FROM impression_rows
    UNION
    SELECT 'app', app_id, app_title, arrival_ms, seq FROM impression_rows
)
WHERE entity_id <> '' GROUP BY entity, entity_id
