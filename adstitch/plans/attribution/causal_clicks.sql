SELECT seq, request_id, click_time, impression_time, click_time - impression_time AS delay_ms
FROM click_rows JOIN stored_impressions USING (request_id)
WHERE request_id <> '' AND click_time >= impression_time
