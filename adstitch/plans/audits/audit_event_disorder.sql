SELECT kind, epoch_ms(arrival_ms)::DATE AS day, count(*) AS records,
       count(*) FILTER (lag_ms > 0) AS behind, count(*) FILTER (lag_ms > 3000) AS behind_3s,
       count(*) FILTER (lag_ms > 300000) AS behind_5m, max(lag_ms) AS max_lag_ms
FROM (
    SELECT *, max(time_ms) OVER (PARTITION BY kind ORDER BY arrival_ms, seq) - time_ms AS lag_ms
    FROM (SELECT DISTINCT * FROM event_rows WHERE time_ms > 0 AND time_ms <= arrival_ms)
)
GROUP BY kind, day
