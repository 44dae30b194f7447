SELECT least(impression_ms, click_ms) // 60000 * 60000 AS minute_ms, count(*) AS requests, count(*) / 60 AS per_second
FROM first_arrivals GROUP BY minute_ms
