SELECT DISTINCT kind, seq,
       CASE WHEN time_ms > arrival_ms THEN 'future' WHEN request_id = '' THEN 'empty_key' ELSE 'accepted' END AS outcome,
       CASE WHEN time_ms > arrival_ms THEN time_ms - arrival_ms END AS ahead_ms
FROM event_rows
