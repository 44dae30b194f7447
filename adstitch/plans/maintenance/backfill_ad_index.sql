WITH nightly AS (
    SELECT * EXCLUDE (seq, arrival_ms), arrival_ms // 86400000 AS day FROM impressions
    QUALIFY row_number() OVER (PARTITION BY request_id, day ORDER BY arrival_ms DESC, seq DESC) = 1
    UNION ALL
    SELECT *, -1 FROM stored_impressions
),
found AS (
    SELECT c.*, greatest(arrival_ms // 86400000, first_day) AS day
    FROM clicks c JOIN (SELECT request_id, min(day) AS first_day FROM nightly GROUP BY request_id) USING (request_id)
    WHERE first_day <= greatest(arrival_ms, click_time::HUGEINT + 299999) // 86400000
),
written AS (
    SELECT i.* EXCLUDE (day), click_time, DATE '1970-01-01' + c.day::INT AS written_day
    FROM found c ASOF JOIN nightly i ON c.request_id = i.request_id AND c.day >= i.day
    WHERE click_time >= impression_time
    QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY c.day DESC, c.arrival_ms DESC, c.seq DESC) = 1
)
FROM written
UNION ALL
SELECT *, NULL FROM indexed_ads ANTI JOIN written USING (request_id)
