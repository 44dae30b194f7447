SELECT 'impression' AS topic, seq, arrival_ms, lower(hex(payload)) AS payload_hex FROM impression_topic
UNION ALL
SELECT 'click', seq, arrival_ms, lower(hex(payload)) FROM click_topic
