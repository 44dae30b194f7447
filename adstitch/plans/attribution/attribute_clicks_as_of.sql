SELECT c.seq, c.request_id, click_time, i.seq AS impression_seq, ad_id, app_id, advertiser_cost,
       click_time - impression_time AS delay_ms
FROM clicks c
ASOF LEFT JOIN (
    FROM impressions
    QUALIFY row_number() OVER (PARTITION BY request_id, impression_time ORDER BY arrival_ms DESC, seq DESC) = 1
) i ON c.request_id = i.request_id AND click_time >= impression_time
