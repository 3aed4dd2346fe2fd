WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
r AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY posted_at DESC NULLS LAST, tweet_id DESC) AS rn FROM posts)
SELECT author_id, author.screen_name AS screen_name, author.display_name AS display_name,
  author.location AS location, author.followers AS followers, author.verified AS verified, posted_at AS as_of
FROM r WHERE rn = 1
