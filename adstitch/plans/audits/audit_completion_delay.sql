SELECT if(click_ms < impression_ms, 'click_first', 'in_order') AS pairing, count(*) AS requests,
       min(delay_ms) AS min_ms, avg(delay_ms) AS mean_ms, max(delay_ms) AS max_ms,
       count(*) FILTER (delay_ms BETWEEN 1000 AND 5000) AS usual_requests
FROM (SELECT *, abs(click_ms - impression_ms) AS delay_ms FROM first_arrivals)
WHERE delay_ms IS NOT NULL GROUP BY pairing
