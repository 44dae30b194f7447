SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY count(delay_ms) DESC, count(*), ad_id)::INT AS place,
       ad_id, count(*) AS requests, count(delay_ms) AS clicked,
       clicked / sum(clicked) OVER (PARTITION BY app_id) AS click_share
FROM requests WHERE ad_id <> '' AND app_id <> ''
GROUP BY app_id, ad_id HAVING clicked > 0
QUALIFY place <= 5
