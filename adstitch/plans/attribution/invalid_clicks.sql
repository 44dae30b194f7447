SELECT c.seq, i.* EXCLUDE (seq, arrival_ms), click_time, impression_time - click_time AS early_ms,
       EXISTS (FROM impressions v WHERE v.request_id = c.request_id AND v.impression_time <= c.click_time)
           AS fits_other_version
FROM clicks c JOIN last_impressions i USING (request_id)
WHERE click_time < impression_time
