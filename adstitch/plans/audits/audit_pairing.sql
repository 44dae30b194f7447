SELECT CASE WHEN click_ms IS NULL THEN 'impression_only'
            WHEN impression_ms IS NULL THEN 'click_only'
            WHEN click_ms < impression_ms THEN 'click_first'
            ELSE 'in_order' END AS pairing,
       count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM first_arrivals GROUP BY pairing
