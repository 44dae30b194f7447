WITH backlogs AS (
    SELECT slot, count(*) AS backlog
    FROM (
        SELECT unnest(range(own_slot, least(found_slot, last_slot, end_slot + 1)::BIGINT)) AS slot FROM click_slots
    )
    GROUP BY slot
)
SELECT slot // 1200 * 3600000 AS hour_ms, sum(backlog)::BIGINT AS requeues, max(backlog) AS peak_backlog,
       first(slot ORDER BY backlog DESC, slot) * 3000 AS peak_ms
FROM backlogs GROUP BY hour_ms
