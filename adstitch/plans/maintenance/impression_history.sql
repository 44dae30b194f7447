WITH marked AS (
    SELECT *, (ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time) AS fields,
           fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY request_id ORDER BY arrival_ms, seq) AS starts
    FROM impressions
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY request_id ORDER BY arrival_ms, seq)::BIGINT AS version FROM marked
)
SELECT request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time, version,
       count(*) AS records, min(arrival_ms) AS valid_from_ms,
       lead(min(arrival_ms)) OVER (PARTITION BY request_id ORDER BY version) AS valid_to_ms
FROM numbered
GROUP BY request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time, version
