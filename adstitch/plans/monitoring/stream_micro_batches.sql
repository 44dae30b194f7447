SELECT topic, arrival_ms // 3000 * 3000 AS batch_ms, count(*) AS records,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       first(seq ORDER BY arrival_ms, seq) AS first_seq, last(seq ORDER BY arrival_ms, seq) AS last_seq
FROM (SELECT 'impression' AS topic, * FROM impression_topic UNION ALL SELECT 'click', * FROM click_topic)
GROUP BY topic, batch_ms
