SELECT window_ms, row_number() OVER (PARTITION BY window_ms ORDER BY count(*) DESC, ad_id)::INT AS place,
       ad_id, count(*) AS clicks
FROM (
    SELECT ad_id, (click_time // 3600000 - unnest(range(6))) * 3600000 AS window_ms
    FROM indexed_ads WHERE ad_id <> '' AND click_time > 0
)
GROUP BY window_ms, ad_id QUALIFY place <= 3
