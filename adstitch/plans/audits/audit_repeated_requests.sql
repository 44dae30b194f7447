SELECT request_id, count(*) AS row_count, count(DISTINCT seq) AS records,
       count(DISTINCT (ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time)) AS versions,
       count(DISTINCT (ad_id, app_id)) AS placements,
       CASE WHEN placements > 1 THEN 'reused' WHEN versions > 1 THEN 'revised'
            WHEN records > 1 THEN 'resent' ELSE 'replayed' END AS verdict
FROM impression_rows WHERE request_id <> '' GROUP BY request_id HAVING count(*) > 1
