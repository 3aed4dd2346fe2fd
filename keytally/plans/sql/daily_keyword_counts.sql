WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
kp AS (
  SELECT p.*, k.keyword FROM posts p
  JOIN (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword) k
    ON contains(lower(replace(p.text, 'İ', 'i' || chr(775))), k.keyword)
)
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, keyword, count(*)::BIGINT AS n_posts FROM kp GROUP BY 1, 2
