SELECT app_id, epoch_ms(impression_time)::DATE AS day, count(*) AS requests, count(delay_ms) AS clicked,
       sum(if(is_clicked, billable_cost, 0)) AS spend,
       sum(clicked) OVER week / sum(count(*)) OVER week AS ctr_7d,
       sum(spend) OVER (PARTITION BY app_id ORDER BY day) AS spend_to_date
FROM requests GROUP BY app_id, day
WINDOW week AS (PARTITION BY app_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
