WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
kp AS (
  SELECT p.*, k.keyword FROM posts p
  JOIN (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword) k
    ON contains(lower(replace(p.text, 'İ', 'i' || chr(775))), k.keyword)
),
w AS (SELECT keyword, tweet_id, unnest(list_distinct(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM kp),
c AS (SELECT keyword, word, count(*)::BIGINT AS n_posts FROM w WHERE word <> keyword GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY n_posts DESC, word) AS rank FROM c)
SELECT keyword, rank::INTEGER AS rank, word, n_posts FROM r WHERE rank <= 10
