WITH silences AS (
    SELECT kind, lag(arrival_ms) OVER (PARTITION BY kind ORDER BY arrival_ms) AS start_ms,
           arrival_ms AS end_ms, end_ms - start_ms AS silent_ms
    FROM (SELECT DISTINCT kind, arrival_ms FROM event_rows)
    QUALIFY silent_ms > 300000
)
SELECT *, (SELECT count(DISTINCT seq) FROM event_rows e
           WHERE e.kind <> s.kind AND arrival_ms > start_ms AND arrival_ms < end_ms) AS other_records
FROM silences s
