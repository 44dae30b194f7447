SELECT isodow(epoch_ms(impression_time))::INT AS weekday, hour(epoch_ms(impression_time))::INT AS hour,
       count(*) AS requests, count(delay_ms) AS clicked, clicked / count(*) AS ctr,
       count(*) / sum(count(*)) OVER () AS traffic_share, avg(billable_cost) FILTER (is_clicked) AS cost_per_click
FROM requests WHERE impression_time > 0 GROUP BY 1, 2
