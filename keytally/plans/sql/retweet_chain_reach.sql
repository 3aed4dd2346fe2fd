WITH RECURSIVE p AS (
  SELECT tweet_id, author_id, retweet_of FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1),
retweets AS (SELECT * FROM p WHERE retweet_of IS NOT NULL),
reached AS (
  SELECT tweet_id, author_id, retweet_of AS origin, 1 AS steps FROM retweets
  WHERE retweet_of NOT IN (SELECT tweet_id FROM retweets)
  UNION ALL
  SELECT r.tweet_id, r.author_id, w.origin, w.steps + 1 FROM reached w JOIN retweets r ON r.retweet_of = w.tweet_id)
SELECT origin AS origin_tweet_id, count(*) AS n_retweets, count(DISTINCT author_id) AS n_authors,
       max(steps) AS max_steps, origin IN (SELECT tweet_id FROM p) AS origin_present
FROM reached GROUP BY origin
