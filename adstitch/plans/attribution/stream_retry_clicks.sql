SELECT seq, request_id, click_time, outcome, attempts, impression_seq FROM live_clicks
