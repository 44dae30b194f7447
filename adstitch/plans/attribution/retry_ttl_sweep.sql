WITH settings AS (SELECT unnest([0, 3000, 30000, 300000, 3600000, 86400000])::BIGINT AS ttl_ms),
tries AS (
    SELECT ttl_ms, own_slot, end_slot,
           greatest(own_slot, (click_time::HUGEINT + ttl_ms - 1) // 3000) AS final_slot,
           if(impression_ms // 3000 <= final_slot, greatest(own_slot, impression_ms // 3000), NULL) AS match_slot
    FROM settings LEFT JOIN (FROM click_slots JOIN first_arrivals USING (request_id)) ON true
)
SELECT ttl_ms, count(match_slot) AS matched,
       count(*) FILTER (match_slot > own_slot) AS matched_on_retry,
       count(*) FILTER (match_slot IS NULL AND final_slot <= end_slot) AS expired,
       count(*) FILTER (match_slot IS NULL AND final_slot > end_slot) AS pending,
       coalesce(sum(coalesce(match_slot, least(final_slot, end_slot)) - own_slot + 1), 0)::BIGINT AS lookups
FROM tries GROUP BY ttl_ms
