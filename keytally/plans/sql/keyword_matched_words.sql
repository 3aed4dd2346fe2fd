WITH t AS (SELECT lower(replace(trim(string_split(value, ',')[11], (SELECT string_agg(chr(i::INTEGER), '') FROM range(1, 33) r(i))), 'İ', 'i' || chr(775))) AS text
           FROM tweet_lines),
w AS (SELECT unnest(list_distinct(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM t),
k AS (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword)
SELECT keyword, word, count(*) AS n_records FROM w JOIN k ON contains(word, keyword) GROUP BY ALL
