WITH already_there AS (
    SELECT c.seq, i.seq AS impression_seq, impression_time, 0 AS wait_ms
    FROM clicks c
    ASOF JOIN (
        FROM impressions QUALIFY row_number() OVER (PARTITION BY request_id, arrival_ms ORDER BY seq DESC) = 1
    ) i ON c.request_id = i.request_id AND c.arrival_ms >= i.arrival_ms
),
awaited AS (
    SELECT c.seq, i.seq, impression_time, i.arrival_ms - c.arrival_ms
    FROM clicks c
    JOIN (
        FROM impressions QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival_ms, seq) = 1
    ) i USING (request_id)
    WHERE i.arrival_ms > c.arrival_ms AND i.arrival_ms - 300000 < click_time
)
SELECT seq, request_id,
       CASE WHEN click_time >= impression_time THEN 'attributed'
            WHEN impression_seq IS NOT NULL THEN 'invalid'
            WHEN click_time > (FROM clock) - 300000 THEN 'pending'
            ELSE 'expired' END AS outcome,
       impression_seq, wait_ms
FROM clicks LEFT JOIN (FROM already_there UNION ALL FROM awaited) USING (seq)
