SELECT seq, arrival_ms, replace(url_path, '/events/', '') AS kind, body
FROM http_requests
WHERE http_method = 'PUT' AND url_path IN ('/events/impression', '/events/click')
