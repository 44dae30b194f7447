SELECT kind, epoch_ms(time_ms)::DATE AS day, count(*) AS records, count(DISTINCT request_id) AS requests,
       count(*) FILTER (epoch_ms(arrival_ms)::DATE > epoch_ms(time_ms)::DATE) AS late_records,
       min(time_ms) AS first_ms, max(time_ms) AS last_ms
FROM (SELECT DISTINCT * FROM event_rows WHERE request_id <> '' AND time_ms <= arrival_ms)
GROUP BY kind, day
