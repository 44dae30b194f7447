SELECT seq, arrival_ms, i.*, click_time
FROM click_rows JOIN stored_impressions i USING (request_id)
WHERE request_id <> '' AND click_time >= impression_time
