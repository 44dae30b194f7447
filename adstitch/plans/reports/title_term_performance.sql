SELECT term, count(DISTINCT ad_id) AS ads, count(*) AS requests, count(*) FILTER (is_clicked) AS clicked,
       clicked / count(*) AS ctr, ctr / (SELECT nullif(avg(is_clicked::INT), 0) FROM requests) AS lift
FROM (
    SELECT DISTINCT request_id, ad_id, is_clicked, lower(unnest(regexp_extract_all(ad_title, '[\p{L}\p{N}]+'))) AS term
    FROM requests
)
GROUP BY term
