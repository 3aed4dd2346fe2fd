WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
n AS (SELECT tweet_id, author_id, posted_at, trim(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS text_norm FROM posts)
SELECT text_norm, count(*)::BIGINT AS n_posts, count(DISTINCT author_id)::BIGINT AS n_authors,
  arg_min(tweet_id, (posted_at, tweet_id)) AS first_tweet_id
FROM n WHERE text_norm IS NOT NULL AND text_norm <> '' GROUP BY 1 HAVING count(*) >= 2
