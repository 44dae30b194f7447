SELECT c.seq, request_id, click_time,
       CASE WHEN click_time >= impression_time THEN 'attributed'
            WHEN i.seq IS NOT NULL THEN 'invalid'
            WHEN click_time > (FROM clock) - 300000 THEN 'pending'
            ELSE 'expired' END AS outcome,
       i.seq AS impression_seq
FROM clicks c LEFT JOIN last_impressions i USING (request_id)
