WITH
-- Every typed row, with defaults for nulls.
impression_rows AS (
    SELECT seq, arrival_ms, coalesce(request_id, '') AS request_id,
           coalesce(ad_id, '') AS ad_id, coalesce(ad_title, '') AS ad_title,
           coalesce(advertiser_cost, 0) AS advertiser_cost,
           coalesce(app_id, '') AS app_id, coalesce(app_title, '') AS app_title,
           coalesce(impression_time, 0) AS impression_time
    FROM ad_impressions
),
click_rows AS (
    SELECT seq, arrival_ms, coalesce(request_id, '') AS request_id, coalesce(click_time, 0) AS click_time
    FROM ad_clicks
),
stored_impressions AS (
    SELECT request_id, coalesce(ad_id, '') AS ad_id, coalesce(ad_title, '') AS ad_title,
           coalesce(advertiser_cost, 0) AS advertiser_cost,
           coalesce(app_id, '') AS app_id, coalesce(app_title, '') AS app_title,
           coalesce(impression_time, 0) AS impression_time
    FROM impression_store
),
indexed_ads AS (
    SELECT request_id, coalesce(ad_id, '') AS ad_id, coalesce(ad_title, '') AS ad_title,
           coalesce(advertiser_cost, 0) AS advertiser_cost,
           coalesce(app_id, '') AS app_id, coalesce(app_title, '') AS app_title,
           coalesce(impression_time, 0) AS impression_time, coalesce(click_time, 0) AS click_time
    FROM ad_index
),
-- Both kinds in one list.
event_rows AS (
    SELECT 'impression' AS kind, seq, arrival_ms, request_id, impression_time AS time_ms FROM impression_rows
    UNION ALL
    SELECT 'click', seq, arrival_ms, request_id, click_time FROM click_rows
),
clock AS (SELECT max(arrival_ms) AS now_ms FROM event_rows),
-- Events that have a request id, each once.
impressions AS (SELECT DISTINCT * FROM impression_rows WHERE request_id <> ''),
clicks AS (SELECT DISTINCT * FROM click_rows WHERE request_id <> ''),
timely_impressions AS (FROM impressions WHERE impression_time BETWEEN arrival_ms - 300000 AND arrival_ms),
timely_clicks AS (FROM clicks WHERE click_time BETWEEN arrival_ms - 300000 AND arrival_ms),
first_arrivals AS (
    SELECT request_id,
           min(arrival_ms) FILTER (kind = 'impression') AS impression_ms,
           min(arrival_ms) FILTER (kind = 'click') AS click_ms
    FROM event_rows WHERE request_id <> '' GROUP BY request_id
),
last_impressions AS (
    FROM impressions QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival_ms DESC, seq DESC) = 1
),
-- Each request's last impression, with the delay of its first valid click.
requests AS (
    SELECT i.*, if(isfinite(advertiser_cost), advertiser_cost, 0) AS billable_cost,
           delay_ms, delay_ms IS NOT NULL AS is_clicked
    FROM last_impressions i
    LEFT JOIN (
        SELECT request_id, min(click_time - impression_time) AS delay_ms
        FROM last_impressions JOIN clicks USING (request_id)
        WHERE click_time >= impression_time GROUP BY request_id
    ) USING (request_id)
),
-- What lookups every three seconds, for five minutes, make of each click.
click_slots AS (
    SELECT c.*, c.arrival_ms // 3000 AS own_slot, (FROM clock) // 3000 AS end_slot,
           greatest(own_slot, (click_time::HUGEINT + 299999) // 3000) AS last_slot,
           if(impression_ms // 3000 <= last_slot, greatest(own_slot, impression_ms // 3000), NULL) AS found_slot
    FROM clicks c JOIN first_arrivals USING (request_id)
),
live_clicks AS (
    SELECT c.seq, c.arrival_ms, c.request_id, click_time, i.seq AS impression_seq, ad_id, advertiser_cost,
           CASE WHEN click_time >= impression_time THEN 'attributed'
                WHEN found_slot IS NOT NULL THEN 'invalid'
                WHEN last_slot > end_slot THEN 'pending'
                ELSE 'expired' END AS outcome,
           (coalesce(found_slot, least(last_slot, end_slot)) - own_slot + 1)::BIGINT AS attempts
    FROM click_slots c
    LEFT JOIN impressions i ON i.request_id = c.request_id AND i.arrival_ms // 3000 <= found_slot
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY i.arrival_ms DESC, i.seq DESC) = 1
)
