WITH cells AS (
    SELECT 'impression' AS kind, arrival_ms,
           unnest(['request_id', 'ad_id', 'ad_title', 'advertiser_cost', 'app_id', 'app_title', 'impression_time']) AS field,
           unnest([request_id, ad_id, ad_title, if(advertiser_cost = 0, '', advertiser_cost::TEXT), app_id, app_title,
                   if(impression_time = 0, '', impression_time::TEXT)]) AS value
    FROM (SELECT DISTINCT * FROM ad_impressions)
    UNION ALL
    SELECT 'click', arrival_ms, unnest(['request_id', 'click_time']),
           unnest([request_id, if(click_time = 0, '', click_time::TEXT)])
    FROM (SELECT DISTINCT * FROM ad_clicks)
)
SELECT kind, epoch_ms(arrival_ms)::DATE AS day, field, count(*) AS records,
       count(*) FILTER (value IS NULL) AS missing, count(*) FILTER (value = '') AS defaults,
       count(DISTINCT nullif(value, '')) AS distinct_values
FROM cells GROUP BY kind, day, field
