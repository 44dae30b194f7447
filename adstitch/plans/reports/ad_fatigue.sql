WITH aged AS (
    SELECT ad_id, is_clicked, epoch_ms(arrival_ms)::DATE AS day, min(day) OVER (PARTITION BY ad_id) AS launch_day
    FROM requests WHERE ad_id <> ''
),
launches AS (SELECT launch_day, count(DISTINCT ad_id) AS launched FROM aged GROUP BY launch_day)
SELECT launch_day, (day - launch_day)::INT AS age_days, count(DISTINCT ad_id) AS active_ads,
       active_ads / launched AS active_share, count(*) AS requests, count(*) FILTER (is_clicked) AS clicked,
       clicked / count(*) AS ctr
FROM aged JOIN launches USING (launch_day) GROUP BY launch_day, age_days, launched
