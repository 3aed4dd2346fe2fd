WITH t AS (SELECT lower(replace(regexp_replace(string_split_regex(value, ',')[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS text FROM tweet_lines),
k AS (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*)::BIGINT AS n_records
FROM t JOIN k a ON contains(t.text, a.keyword) JOIN k b ON contains(t.text, b.keyword)
WHERE a.keyword < b.keyword
GROUP BY 1, 2
