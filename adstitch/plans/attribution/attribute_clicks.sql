SELECT i.* EXCLUDE (seq, arrival_ms), click_time
FROM last_impressions i JOIN clicks c USING (request_id)
WHERE click_time >= impression_time
QUALIFY row_number() OVER (PARTITION BY i.request_id ORDER BY c.arrival_ms DESC, c.seq DESC) = 1
