WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
r AS (SELECT author_id, author.followers AS followers,
        row_number() OVER (PARTITION BY author_id ORDER BY posted_at, tweet_id) AS a,
        row_number() OVER (PARTITION BY author_id ORDER BY posted_at DESC, tweet_id DESC) AS z,
        count(*) OVER (PARTITION BY author_id) AS n
      FROM posts)
SELECT author_id, max(followers) FILTER (WHERE a = 1) AS first_followers,
  max(followers) FILTER (WHERE z = 1) AS last_followers,
  max(followers) FILTER (WHERE z = 1) - max(followers) FILTER (WHERE a = 1) AS growth
FROM r WHERE n >= 2 GROUP BY author_id
