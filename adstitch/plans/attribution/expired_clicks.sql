FROM click_rows ANTI JOIN stored_impressions USING (request_id)
WHERE request_id <> '' AND click_time <= (FROM clock) - 300000
