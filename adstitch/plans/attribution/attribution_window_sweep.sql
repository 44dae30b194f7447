SELECT app_id, window_ms, count(*) FILTER (delay_ms <= window_ms) AS ads,
       sum(if(delay_ms <= window_ms, billable_cost, 0)) AS spend, ads / count(*) AS share
FROM (
    SELECT *, unnest([1000, 5000, 60000, 300000, 3600000, 86400000, 604800000])::BIGINT AS window_ms
    FROM requests WHERE is_clicked
)
GROUP BY app_id, window_ms
