WITH counts AS (
    SELECT app_id, arrival_ms // 3600000 AS hour, count(DISTINCT seq) AS n FROM impression_rows GROUP BY ALL
),
grid AS (
    SELECT app_id, unnest((SELECT range(min(hour), max(hour) + 1) FROM counts)) AS hour
    FROM (SELECT DISTINCT app_id FROM counts)
),
judged AS (
    SELECT app_id, hour * 3600000 AS hour_ms, coalesce(n, 0) AS impressions,
           quantile_disc(coalesce(n, 0), 0.5) OVER week AS usual
    FROM grid LEFT JOIN counts USING (app_id, hour)
    WINDOW week AS (PARTITION BY app_id, hour % 24 ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week = 7
)
SELECT *, if(impressions > usual, 'surge', 'drop') AS direction
FROM judged
WHERE (impressions >= 10 AND impressions > 4 * usual) OR (usual >= 10 AND usual > 4 * impressions)
