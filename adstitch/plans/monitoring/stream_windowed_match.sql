SELECT c.seq, c.request_id, click_time, i.seq AS impression_seq, ad_id, app_id, click_time - impression_time AS delay_ms
FROM timely_clicks c
LEFT JOIN timely_impressions i
    ON i.request_id = c.request_id AND impression_time BETWEEN click_time - 300000 AND click_time
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY impression_time DESC, i.arrival_ms DESC, i.seq DESC) = 1
