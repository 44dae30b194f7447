WITH gaps AS (
    SELECT *, click_time - lag(click_time) OVER (PARTITION BY request_id ORDER BY click_time) AS gap_ms
    FROM (SELECT DISTINCT request_id, click_time FROM timely_clicks)
),
runs AS (SELECT *, sum(if(gap_ms < 60000, 0, 1)) OVER (PARTITION BY request_id ORDER BY click_time) AS run FROM gaps)
SELECT request_id, min(click_time) AS start_ms, max(click_time) AS end_ms, count(*) AS clicks
FROM runs GROUP BY request_id, run HAVING count(*) >= 3
