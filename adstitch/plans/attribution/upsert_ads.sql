WITH written AS (
    SELECT i.*, click_time
    FROM clicks JOIN stored_impressions i USING (request_id)
    WHERE click_time >= impression_time
    QUALIFY row_number() OVER (PARTITION BY i.request_id ORDER BY arrival_ms DESC, seq DESC) = 1
)
FROM written
UNION ALL
FROM indexed_ads ANTI JOIN written USING (request_id)
