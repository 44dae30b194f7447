SELECT grouping(day, app_id, ad_id)::INT AS rolled_up, day, app_id, ad_id, count(*) AS ads,
       sum(if(isfinite(advertiser_cost), advertiser_cost, 0)) AS spend, spend / ads AS mean_cost
FROM (SELECT *, epoch_ms(click_time)::DATE AS day FROM indexed_ads)
GROUP BY CUBE (day, app_id, ad_id) HAVING ads > 0
