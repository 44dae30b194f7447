WITH live AS (
    SELECT request_id, impression_seq AS live_impression_seq, seq AS live_click_seq
    FROM live_clicks WHERE outcome = 'attributed'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival_ms DESC, seq DESC) = 1
),
batch AS (
    SELECT request_id, i.seq AS batch_impression_seq, c.seq AS batch_click_seq
    FROM last_impressions i JOIN clicks c USING (request_id)
    WHERE click_time >= impression_time
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.arrival_ms DESC, c.seq DESC) = 1
)
SELECT request_id,
       CASE WHEN batch_click_seq IS NULL THEN 'live_only'
            WHEN live_click_seq IS NULL THEN 'batch_only'
            ELSE 'other_pair' END AS difference,
       live_impression_seq, live_click_seq, batch_impression_seq, batch_click_seq
FROM live FULL JOIN batch USING (request_id)
WHERE (live_impression_seq, live_click_seq) IS DISTINCT FROM (batch_impression_seq, batch_click_seq)
