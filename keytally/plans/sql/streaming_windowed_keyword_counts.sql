WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
kp AS (
  SELECT p.*, k.keyword FROM posts p
  JOIN (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword) k
    ON contains(lower(replace(p.text, 'İ', 'i' || chr(775))), k.keyword)
),
w AS (SELECT make_timestamp(floor(epoch_us(posted_at) / 3600000000)::BIGINT * 3600000000) AS window_start, keyword
      FROM kp WHERE posted_at IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, keyword, count(*)::BIGINT AS n_posts
FROM w GROUP BY 1, 3
