WITH per_request AS (
    SELECT request_id, app_id, count(c.seq) AS n, count(*) FILTER (click_time < impression_time) AS early,
           count(*) FILTER (click_time::HUGEINT - impression_time BETWEEN 0 AND 999) AS instant
    FROM last_impressions LEFT JOIN clicks c USING (request_id) GROUP BY ALL
)
SELECT app_id, count(*) AS requests, sum(n)::BIGINT AS clicks, sum(early)::BIGINT AS early_clicks,
       sum(instant)::BIGINT AS instant_clicks, (sum(n) - count(*) FILTER (n > 0))::BIGINT AS repeat_clicks,
       max(n) AS max_clicks, sum(early + instant) / nullif(sum(n), 0) AS suspect_share
FROM per_request GROUP BY app_id
