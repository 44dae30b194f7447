SELECT seq, i.*, click_time
FROM click_rows JOIN stored_impressions i USING (request_id)
WHERE request_id <> ''
