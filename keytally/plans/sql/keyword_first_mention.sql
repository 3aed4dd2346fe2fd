WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
kp AS (
  SELECT p.*, k.keyword FROM posts p
  JOIN (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword) k
    ON contains(lower(replace(p.text, 'İ', 'i' || chr(775))), k.keyword)
),
r AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY posted_at, tweet_id) AS rn FROM kp WHERE posted_at IS NOT NULL)
SELECT keyword, tweet_id, author_id, posted_at, text FROM r WHERE rn = 1
