WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
kp AS (
  SELECT p.*, k.keyword FROM posts p
  JOIN (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword) k
    ON contains(lower(replace(p.text, 'İ', 'i' || chr(775))), k.keyword)
),
h AS (SELECT keyword, floor(epoch_us(posted_at) / 3600000000)::BIGINT AS h, count(*)::BIGINT AS n
      FROM kp WHERE posted_at IS NOT NULL GROUP BY 1, 2),
h0 AS (SELECT min(floor(epoch_us(posted_at) / 3600000000))::BIGINT AS h0 FROM posts),
b AS (SELECT h.*, (SELECT coalesce(sum(x.n), 0) FROM h x WHERE x.keyword = h.keyword AND x.h BETWEEN h.h - 24 AND h.h - 1) / 24.0 AS baseline FROM h)
SELECT make_timestamp(b.h * 3600000000) AS hour_start, keyword, n AS n_posts, baseline::DOUBLE AS baseline
FROM b, h0 WHERE b.h >= h0.h0 + 24 AND n >= 10 AND n > 3 * baseline
