WITH searches AS (
    SELECT search, unnest(string_split(search, ' ')) AS term
    FROM (SELECT unnest(['winter boots', 'free trial', 'smart camera sale']) AS search)
),
words AS (SELECT request_id, lower(unnest(regexp_extract_all(ad_title, '[\p{L}\p{N}]+'))) AS term FROM indexed_ads),
lengths AS (SELECT request_id, count(*) AS len, count(*) OVER () AS total, avg(len) OVER () AS mean FROM words GROUP BY 1),
postings AS (SELECT request_id, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n FROM words GROUP BY 1, 2)
SELECT search, request_id, count(*)::INT AS matched_terms,
       sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean))) AS score
FROM searches JOIN postings USING (term) JOIN lengths USING (request_id)
GROUP BY search, request_id
