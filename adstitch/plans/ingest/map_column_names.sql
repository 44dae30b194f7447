SELECT request_id AS requestId, ad_id AS adId, ad_title AS adTitle, advertiser_cost AS advertiserCost,
       app_id AS appId, app_title AS appTitle, impression_time AS impressionTime
FROM stored_impressions
