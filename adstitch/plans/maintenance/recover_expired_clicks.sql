SELECT c.seq, i.* EXCLUDE (seq, arrival_ms), click_time, (i.arrival_ms - (last_slot + 1) * 3000)::BIGINT AS missed_by_ms
FROM click_slots c
JOIN (
    FROM impressions QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival_ms, seq) = 1
) i USING (request_id)
WHERE i.arrival_ms >= (last_slot + 1) * 3000 AND click_time >= impression_time
