WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
c AS (SELECT retweet_of AS tweet_id, count(*)::BIGINT AS n_retweets, count(DISTINCT author_id)::BIGINT AS n_authors
      FROM posts WHERE retweet_of IS NOT NULL GROUP BY 1)
SELECT c.tweet_id, n_retweets, n_authors, c.tweet_id IN (SELECT tweet_id FROM posts) AS original_present FROM c
