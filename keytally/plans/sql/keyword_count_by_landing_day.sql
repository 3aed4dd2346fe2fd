WITH t AS (SELECT lower(replace(string_split(value, ',')[11], 'İ', 'i' || chr(775))) AS text,
                  CASE WHEN regexp_matches(regexp_extract(file_name, '([^/]*)/[^/]*$', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN try_cast(regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS DATE) END AS landing_day
           FROM tweet_lines),
k AS (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword)
SELECT landing_day, keyword, count(*) AS n_records FROM t JOIN k ON contains(text, keyword) GROUP BY ALL
