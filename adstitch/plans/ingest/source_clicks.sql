SELECT seq, arrival_ms, lower(hex(payload)) AS payload_hex FROM click_topic
