SELECT * EXCLUDE (seq, arrival_ms) FROM last_impressions
UNION ALL
FROM stored_impressions ANTI JOIN last_impressions USING (request_id)
