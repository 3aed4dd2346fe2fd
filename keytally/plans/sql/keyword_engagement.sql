WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
live AS (
  SELECT tweet_id FROM tweet_stream GROUP BY tweet_id
  HAVING bool_or(event_kind = 'post') AND NOT bool_or(event_kind = 'delete')
),
rc AS (SELECT tweet_id, arg_max(retweet_count, (received_at, delivery_id)) AS retweet_count FROM tweet_stream
       WHERE event_kind IN ('post', 'metrics') AND retweet_count IS NOT NULL GROUP BY 1),
lc AS (SELECT tweet_id, arg_max(like_count, (received_at, delivery_id)) AS like_count FROM tweet_stream
       WHERE event_kind IN ('post', 'metrics') AND like_count IS NOT NULL GROUP BY 1),
kp AS (
  SELECT p.*, k.keyword FROM (SELECT p.tweet_id, p.text, rc.retweet_count, lc.like_count FROM posts p JOIN live USING (tweet_id) LEFT JOIN rc USING (tweet_id) LEFT JOIN lc USING (tweet_id)) p
  JOIN (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword) k
    ON contains(lower(replace(p.text, 'İ', 'i' || chr(775))), k.keyword)
)
SELECT keyword, count(*)::BIGINT AS n_posts, coalesce(sum(retweet_count), 0)::BIGINT AS total_retweets,
  coalesce(sum(like_count), 0)::BIGINT AS total_likes
FROM kp GROUP BY 1
