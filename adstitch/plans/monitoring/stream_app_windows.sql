SELECT app_id, impression_time // 3600000 * 3600000 AS hour_ms, count(*) AS impressions,
       count(DISTINCT request_id) AS requests, sum(if(isfinite(advertiser_cost), advertiser_cost, 0)) AS cost
FROM timely_impressions GROUP BY app_id, hour_ms
