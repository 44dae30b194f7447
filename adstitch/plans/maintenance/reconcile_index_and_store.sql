WITH compared AS (
    SELECT a.request_id, s.request_id IS NULL AS is_missing, click_time < s.impression_time AS is_early,
           concat_ws(',', if(a.ad_id <> s.ad_id, 'ad_id', NULL), if(a.ad_title <> s.ad_title, 'ad_title', NULL),
                     if(a.advertiser_cost <> s.advertiser_cost, 'advertiser_cost', NULL),
                     if(a.app_id <> s.app_id, 'app_id', NULL), if(a.app_title <> s.app_title, 'app_title', NULL),
                     if(a.impression_time <> s.impression_time, 'impression_time', NULL)) AS changes
    FROM indexed_ads a LEFT JOIN stored_impressions s ON a.request_id = s.request_id
)
SELECT request_id,
       CASE WHEN is_missing THEN 'no_impression' WHEN is_early THEN 'click_before_impression' ELSE 'stale' END AS problem,
       if(is_missing, NULL, changes) AS changed_fields
FROM compared WHERE is_missing OR is_early OR changes <> ''
