WITH compared AS (
    SELECT n.* EXCLUDE (seq, arrival_ms), o.request_id IS NULL AS is_new,
           concat_ws(',', if(o.ad_id <> n.ad_id, 'ad_id', NULL), if(o.ad_title <> n.ad_title, 'ad_title', NULL),
                     if(o.advertiser_cost <> n.advertiser_cost, 'advertiser_cost', NULL),
                     if(o.app_id <> n.app_id, 'app_id', NULL), if(o.app_title <> n.app_title, 'app_title', NULL),
                     if(o.impression_time <> n.impression_time, 'impression_time', NULL)) AS changed_fields
    FROM last_impressions n LEFT JOIN stored_impressions o ON o.request_id = n.request_id
)
SELECT * EXCLUDE (is_new, changed_fields),
       CASE WHEN is_new THEN 'inserted' WHEN changed_fields = '' THEN 'unchanged' ELSE 'updated' END AS action,
       changed_fields
FROM compared
UNION ALL
SELECT *, 'kept', '' FROM stored_impressions ANTI JOIN last_impressions USING (request_id)
