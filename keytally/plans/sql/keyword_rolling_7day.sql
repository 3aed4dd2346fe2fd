WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
kp AS (
  SELECT p.*, k.keyword FROM posts p
  JOIN (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword) k
    ON contains(lower(replace(p.text, 'İ', 'i' || chr(775))), k.keyword)
),
d AS (SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, keyword, count(*)::BIGINT AS n FROM kp WHERE posted_at IS NOT NULL GROUP BY 1, 2),
span AS (SELECT min(CAST(timezone('UTC', posted_at) AS DATE)) AS lo, max(CAST(timezone('UTC', posted_at) AS DATE)) AS hi FROM posts),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
grid AS (SELECT day, keyword FROM days, (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword))
SELECT g.day, g.keyword, coalesce(d.n, 0)::BIGINT AS n_posts,
  (SELECT coalesce(sum(d2.n), 0) FROM d d2 WHERE d2.keyword = g.keyword AND d2.day BETWEEN g.day - 6 AND g.day)::BIGINT AS n_posts_7d
FROM grid g LEFT JOIN d ON d.day = g.day AND d.keyword = g.keyword
