SELECT ad_id, count(*) AS ads, sum(if(isfinite(advertiser_cost), advertiser_cost, 0)) AS spend
FROM (
    FROM live_clicks WHERE outcome = 'attributed'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival_ms DESC, seq DESC) = 1
)
GROUP BY ad_id
