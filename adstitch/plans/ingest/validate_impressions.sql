FROM impression_rows WHERE request_id <> '' AND impression_time <= arrival_ms
