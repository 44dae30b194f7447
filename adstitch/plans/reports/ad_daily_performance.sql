SELECT ad_id, epoch_ms(impression_time)::DATE AS day, count(*) AS requests, count(delay_ms) AS clicked,
       clicked / count(*) AS ctr, count(DISTINCT nullif(app_id, '')) AS apps,
       sum(if(is_clicked, billable_cost, 0)) AS spend
FROM requests GROUP BY ad_id, day
