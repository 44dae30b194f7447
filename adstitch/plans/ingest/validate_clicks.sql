FROM click_rows WHERE request_id <> '' AND click_time <= arrival_ms
