SELECT seq, request_id, ad_id, app_id, impression_time
FROM timely_impressions i
WHERE NOT EXISTS (
    FROM timely_clicks c
    WHERE c.request_id = i.request_id AND click_time BETWEEN impression_time AND impression_time + 300000
)
