WITH judged AS (
    SELECT app_id, if(isfinite(advertiser_cost), advertiser_cost, 0) AS billable_cost,
           impression_time < 1740355200000 AS too_old,
           (SELECT count(*) FROM clicks c WHERE c.request_id = i.request_id AND click_time >= impression_time) AS hits
    FROM stored_impressions i
)
SELECT app_id, count(*) FILTER (NOT too_old) AS kept, count(*) FILTER (too_old) AS removed,
       sum(if(too_old, hits, 0))::BIGINT AS lost_clicks, count(*) FILTER (too_old AND hits > 0) AS lost_ads,
       sum(if(too_old AND hits > 0, billable_cost, 0)) AS lost_spend
FROM judged GROUP BY app_id
